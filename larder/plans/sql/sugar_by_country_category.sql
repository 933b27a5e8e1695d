SELECT country, category, ((2 * s + n) // (2 * n)) / 100.0 AS moyenne_sucre_100g
FROM (
    SELECT country, category, CAST(sum(sugars_100g * 100) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS n
    FROM all_kpi
    WHERE country IS NOT NULL AND sugars_100g IS NOT NULL
    GROUP BY country, category
)
ORDER BY moyenne_sucre_100g DESC
