-- standalone
SELECT CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE code IS NULL OR trim(code, ' ') = '') AS BIGINT) AS rows_without_code,
       CAST(count(DISTINCT code) FILTER (WHERE trim(code, ' ') <> '') AS BIGINT) AS distinct_valid_codes
FROM (SELECT code FROM product_feed UNION ALL SELECT code FROM product_batch)
