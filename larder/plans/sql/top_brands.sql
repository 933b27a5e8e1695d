SELECT brand_name, CAST(sum(total_brand_products) AS BIGINT) AS total
FROM all_kpi GROUP BY brand_name
ORDER BY total DESC, brand_name ASC
LIMIT 20
