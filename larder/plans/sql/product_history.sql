-- with: batch
, compared AS (
    SELECT b.code, b.product_name, b.brand_sk, b.primary_category_sk, b.countries_multi,
           p.product_sk AS stored_sk,
           b.product_name IS NOT DISTINCT FROM p.product_name
           AND b.brand_sk IS NOT DISTINCT FROM p.brand_sk
           AND b.primary_category_sk IS NOT DISTINCT FROM p.primary_category_sk
           AND b.countries_multi IS NOT DISTINCT FROM p.countries_multi AS same
    FROM batch_keyed b LEFT JOIN (SELECT * FROM dim_product WHERE is_current) p ON b.code = p.code
),
opening AS (SELECT * FROM compared WHERE stored_sk IS NULL OR NOT same)
SELECT p.product_sk, p.code, p.product_name, p.brand_sk, p.primary_category_sk, p.countries_multi, p.effective_from,
       CASE WHEN o.stored_sk IS NOT NULL THEN DATE '2026-07-01' ELSE p.effective_to END AS effective_to,
       CASE WHEN o.stored_sk IS NOT NULL THEN FALSE ELSE p.is_current END AS is_current
FROM dim_product p LEFT JOIN opening o ON p.product_sk = o.stored_sk
UNION ALL
SELECT CAST((SELECT max(product_sk) FROM dim_product) + row_number() OVER (ORDER BY code) AS BIGINT), code,
       product_name, brand_sk, primary_category_sk, countries_multi, DATE '2026-07-01', CAST(NULL AS DATE), TRUE
FROM opening
