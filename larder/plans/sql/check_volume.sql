SELECT v.n AS view_rows, e.n AS expected_rows, v.n = e.n AS passed
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM all_kpi) v,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM silver
      WHERE last_modified_t IS NOT NULL AND brand_name IS NOT NULL AND brand_name <> '') e
