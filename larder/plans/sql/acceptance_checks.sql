SELECT 'check_orphans' AS check_name, passed, CAST(missing_product + missing_time AS BIGINT) AS violations
FROM (SELECT CAST((SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_sk = f.product_sk)) AS BIGINT) AS missing_product,
       CAST((SELECT count(*) FROM fact f WHERE f.time_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.time_sk = f.time_sk)) AS BIGINT) AS missing_time,
       (SELECT count(*) FROM fact f WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_sk = f.product_sk)) = 0
       AND (SELECT count(*) FROM fact f WHERE f.time_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_time t WHERE t.time_sk = f.time_sk)) = 0 AS passed)
UNION ALL
SELECT 'check_unique_barcodes', count(*) = 0, CAST(count(*) AS BIGINT) FROM (SELECT code, CAST(count(*) AS BIGINT) AS occurrences FROM dim_product WHERE is_current GROUP BY code HAVING count(*) > 1)
UNION ALL
SELECT 'check_country_label', count(*) = 1 AND count(*) FILTER (WHERE country_code = lower(country_code)) = 1, CAST(NULL AS BIGINT)
FROM (SELECT country_sk, country_code FROM dim_country WHERE strip_accents(lower(country_code)) = strip_accents(lower('haïti')))
UNION ALL
SELECT 'check_score_range', passed, CAST(NULL AS BIGINT) FROM (SELECT min(completeness_score) AS min_score, max(completeness_score) AS max_score,
       coalesce(min(completeness_score) >= 0 AND max(completeness_score) <= 1, min(completeness_score) IS NULL) AS passed
FROM all_kpi)
UNION ALL
SELECT 'check_volume', passed, CAST(NULL AS BIGINT) FROM (SELECT v.n AS view_rows, e.n AS expected_rows, v.n = e.n AS passed
FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM all_kpi) v,
     (SELECT CAST(count(*) AS BIGINT) AS n FROM silver
      WHERE last_modified_t IS NOT NULL AND brand_name IS NOT NULL AND brand_name <> '') e)
UNION ALL
SELECT 'check_healthy_flag', passed, violations FROM (SELECT CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE is_healthy_score IS DISTINCT FROM 1) AS BIGINT) AS violations,
       count(*) FILTER (WHERE is_healthy_score IS DISTINCT FROM 1) = 0 AS passed
FROM all_kpi WHERE lower(nutriscore_grade) = 'a')
UNION ALL
SELECT 'check_salt_ratio', passed, violations FROM (SELECT CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE salt_100g IS NULL OR abs(salt_100g - 2.5 * sodium_100g) > 0.02) AS BIGINT) AS violations,
       count(*) FILTER (WHERE salt_100g IS NULL OR abs(salt_100g - 2.5 * sodium_100g) > 0.02) = 0 AS passed
FROM all_kpi WHERE sodium_100g > 0)
UNION ALL
SELECT 'check_steps_logged', count(*) FILTER (WHERE NOT logged) = 0, CAST(count(*) FILTER (WHERE NOT logged) AS BIGINT)
FROM (SELECT s.step_name, coalesce(c.n, 0) > 0 AS logged, CAST(coalesce(c.n, 0) AS BIGINT) AS times
FROM (VALUES ('1_SILVER_CLEANING'), ('2_DIM_TIME'), ('3_DIM_BRAND'), ('4_DIM_CATEGORY'),
             ('5_DIM_COUNTRY'), ('6_DIM_PRODUCT'), ('7_FACT_NUTRITION')) AS s(step_name)
LEFT JOIN (SELECT step_name, count(*) AS n FROM run_log GROUP BY step_name) c ON s.step_name = c.step_name)
