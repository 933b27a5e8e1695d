SELECT * FROM (
    SELECT country, brand_name, products,
           CAST(row_number() OVER (PARTITION BY country ORDER BY products DESC, brand_name ASC) AS INTEGER) AS position
    FROM (SELECT country, brand_name, CAST(count(*) AS BIGINT) AS products FROM all_kpi
          WHERE country IS NOT NULL GROUP BY country, brand_name)
) WHERE position <= 20
