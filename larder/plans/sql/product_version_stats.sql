-- standalone
SELECT code, CAST(count(*) AS BIGINT) AS versions,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM product_feed p2 WHERE p2.code = f.code)) AS BIGINT) AS distinct_versions,
       min(t) AS first_edit, max(t) AS last_edit,
       CAST(count(*) FILTER (WHERE t IS NULL) AS BIGINT) AS null_edit_rows
FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(last_modified_t, ' '), '[+-]?[0-9]+')
                   THEN TRY_CAST(trim(last_modified_t, ' ') AS BIGINT) END AS t
    FROM product_feed WHERE trim(code, ' ') <> ''
) f
GROUP BY code
