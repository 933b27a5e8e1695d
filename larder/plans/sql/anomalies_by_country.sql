SELECT country, products, anomalies, ((20000 * anomalies + products) // (2 * products)) / 100.0 AS anomaly_pct
FROM (
    SELECT country, CAST(count(*) AS BIGINT) AS products,
           CAST(count(*) FILTER (WHERE salt_100g > 25 OR sugars_100g > 80 OR energy_kcal_100g > 900) AS BIGINT) AS anomalies
    FROM all_kpi WHERE country IS NOT NULL GROUP BY country
)
