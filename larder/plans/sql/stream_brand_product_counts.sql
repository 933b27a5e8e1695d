-- over: product_feed and product_batch
SELECT min(brand_name) AS brand_name, CAST(count(*) AS BIGINT) AS products
FROM silver WHERE brand_name <> ''
GROUP BY strip_accents(lower(brand_name))
