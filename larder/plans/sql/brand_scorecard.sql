SELECT brand_name, products,
       ((20000 * ab + products) // (2 * products)) / 100.0 AS ab_pct,
       ((200 * h + products) // (2 * products)) / 100.0 AS completeness_pct,
       anomalies
FROM (
    SELECT brand_name, CAST(count(*) AS BIGINT) AS products, CAST(sum(is_healthy_score) AS BIGINT) AS ab,
           CAST(sum(completeness_score * 100) AS BIGINT) AS h,
           CAST(count(*) FILTER (WHERE salt_100g > 25 OR sugars_100g > 80 OR energy_kcal_100g > 900) AS BIGINT) AS anomalies
    FROM all_kpi GROUP BY brand_name
)
