SELECT iso_week, ((200 * h + n) // (2 * n)) / 100.0 AS completude_hebdo
FROM (
    SELECT iso_week, CAST(sum(completeness_score * 100) AS BIGINT) AS h, CAST(count(*) AS BIGINT) AS n
    FROM all_kpi GROUP BY iso_week
)
ORDER BY iso_week ASC
