-- with: batch
, compared AS (
    SELECT b.code, p.product_sk AS stored_sk,
           b.product_name IS NOT DISTINCT FROM p.product_name
           AND b.brand_sk IS NOT DISTINCT FROM p.brand_sk
           AND b.primary_category_sk IS NOT DISTINCT FROM p.primary_category_sk
           AND b.countries_multi IS NOT DISTINCT FROM p.countries_multi AS same
    FROM batch_keyed b LEFT JOIN dim_product p ON b.code = p.code
),
current_keys AS (
    SELECT code, stored_sk AS product_sk FROM compared WHERE stored_sk IS NOT NULL AND same
    UNION ALL
    SELECT code, CAST((SELECT max(product_sk) FROM dim_product) + row_number() OVER (ORDER BY code) AS BIGINT)
    FROM compared WHERE stored_sk IS NULL OR NOT same
)
SELECT * FROM fact WHERE product_sk NOT IN (SELECT product_sk FROM current_keys)
UNION ALL
SELECT k.product_sk AS fact_sk, k.product_sk, f.* EXCLUDE (fact_sk, product_sk)
FROM batch_fact f JOIN upserted_product u ON u.product_sk = f.product_sk AND u.is_current JOIN current_keys k ON k.code = u.code
