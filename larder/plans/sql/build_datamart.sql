, step_counts AS (
    SELECT 1 AS i, '1_SILVER_CLEANING' AS step_name, (SELECT count(*) FROM product_feed) AS n_in, (SELECT count(*) FROM silver) AS n_out
    UNION ALL SELECT 2, '2_DIM_TIME', (SELECT count(*) FROM silver), (SELECT count(*) FROM dim_time)
    UNION ALL SELECT 3, '3_DIM_BRAND', (SELECT count(*) FROM silver), (SELECT count(*) FROM dim_brand)
    UNION ALL SELECT 4, '4_DIM_CATEGORY', (SELECT count(*) FROM silver), (SELECT count(*) FROM dim_category)
    UNION ALL SELECT 5, '5_DIM_COUNTRY', (SELECT count(*) FROM silver), (SELECT count(*) FROM dim_country)
    UNION ALL SELECT 6, '6_DIM_PRODUCT', (SELECT count(*) FROM silver), (SELECT count(*) FROM dim_product)
    UNION ALL SELECT 7, '7_FACT_NUTRITION', (SELECT count(*) FROM silver), (SELECT count(*) FROM fact)
)
SELECT CAST((SELECT coalesce(max(log_id), 0) FROM run_log) + i AS BIGINT) AS log_id,
       'nutrition_mart_load' AS job_name, step_name,
       CAST(n_in AS BIGINT) AS input_count, CAST(n_out AS BIGINT) AS output_count,
       CAST(n_in - n_out AS BIGINT) AS rejected_count,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS timestamp
FROM step_counts
