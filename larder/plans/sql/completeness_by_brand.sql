SELECT brand_name, ((200 * h + n) // (2 * n)) / 100.0 AS taux_completude_moyen
FROM (
    SELECT brand_name, CAST(sum(completeness_score * 100) AS BIGINT) AS h, CAST(count(*) AS BIGINT) AS n
    FROM all_kpi GROUP BY brand_name
)
ORDER BY taux_completude_moyen DESC
