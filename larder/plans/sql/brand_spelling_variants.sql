, raw_spellings AS (
    SELECT DISTINCT trim(brands, ' ') AS spelling FROM product_feed
    WHERE trim(code, ' ') <> '' AND brands IS NOT NULL
),
spellings AS (
    SELECT d.brand_name, count(*) AS raw_spellings
    FROM raw_spellings r JOIN dim_brand d ON strip_accents(lower(r.spelling)) = strip_accents(lower(d.brand_name))
    GROUP BY d.brand_name
),
products AS (
    SELECT d.brand_name, count(*) AS products
    FROM silver s JOIN dim_brand d ON strip_accents(lower(s.brand_name)) = strip_accents(lower(d.brand_name))
    GROUP BY d.brand_name
)
SELECT s.brand_name, CAST(s.raw_spellings AS BIGINT) AS raw_spellings, CAST(coalesce(p.products, 0) AS BIGINT) AS products
FROM spellings s LEFT JOIN products p ON s.brand_name = p.brand_name
WHERE s.raw_spellings > 1
