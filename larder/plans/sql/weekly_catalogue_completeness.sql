-- over: product_feed and product_batch
, versions AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY code, last_modified_t ORDER BY
            product_name ASC NULLS LAST, brand_name ASC NULLS LAST, category_code ASC NULLS LAST, countries_multi ASC NULLS LAST, nutriscore_grade ASC NULLS LAST, nova_group ASC NULLS LAST, environmental_score_grade ASC NULLS LAST, energy_kcal_100g ASC NULLS LAST, fat_100g ASC NULLS LAST, saturated_fat_100g ASC NULLS LAST, sugars_100g ASC NULLS LAST, salt_100g ASC NULLS LAST, proteins_100g ASC NULLS LAST, fiber_100g ASC NULLS LAST, sodium_100g ASC NULLS LAST) AS n
        FROM cleaned WHERE last_modified_t IS NOT NULL
    ) WHERE n = 1
),
scored AS (
    SELECT code, last_modified_t,
           date_trunc('week', CAST(DATE '1970-01-01' + CAST((last_modified_t - ((last_modified_t % 86400) + 86400) % 86400) // 86400 AS INTEGER) AS DATE)) AS week,
           CASE WHEN product_name IS NOT NULL THEN 4 ELSE 0 END + CASE WHEN nutriscore_grade IS NOT NULL THEN 3 ELSE 0 END
           + CASE WHEN brand_name IS NOT NULL THEN 3 ELSE 0 END AS tenths
    FROM versions
),
standing AS (
    SELECT w.week, s.code, arg_max(s.tenths, s.last_modified_t) AS tenths
    FROM (SELECT DISTINCT week FROM scored) w JOIN scored s ON s.week <= w.week GROUP BY w.week, s.code
)
SELECT strftime(week, '%G-W%V') AS iso_week, count(*) AS products,
       CAST((2000 * sum(tenths) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS completeness_pct
FROM standing GROUP BY week
