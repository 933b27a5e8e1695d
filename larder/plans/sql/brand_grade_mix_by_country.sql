, per_grade AS (
    SELECT country, brand_name, lower(nutriscore_grade) AS nutriscore_grade, CAST(count(*) AS BIGINT) AS products
    FROM all_kpi WHERE country IS NOT NULL AND nutriscore_grade IS NOT NULL
    GROUP BY country, brand_name, lower(nutriscore_grade)
)
SELECT country, brand_name, nutriscore_grade, products,
       ((20000 * products + graded) // (2 * graded)) / 100.0 AS share_pct
FROM (SELECT *, sum(products) OVER (PARTITION BY country, brand_name) AS graded FROM per_grade)
