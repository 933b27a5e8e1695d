SELECT * FROM (
    SELECT year, brand_name, total,
           CAST(rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS rank
    FROM (SELECT year, brand_name, CAST(sum(total_brand_products) AS BIGINT) AS total FROM all_kpi
          GROUP BY year, brand_name)
) WHERE rank <= 20
