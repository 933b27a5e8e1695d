SELECT iso_week, products,
       ((20000 * ab + products) // (2 * products)) / 100.0 AS ab_pct,
       ((200 * h + products) // (2 * products)) / 100.0 AS completeness_pct
FROM (
    SELECT iso_week, CAST(count(*) AS BIGINT) AS products, CAST(sum(is_healthy_score) AS BIGINT) AS ab,
           CAST(sum(completeness_score * 100) AS BIGINT) AS h
    FROM all_kpi GROUP BY iso_week
)
ORDER BY iso_week
