SELECT category, lower(nutriscore_grade) AS nutriscore_grade, CAST(count(*) AS BIGINT) AS nombre_produits
FROM all_kpi
WHERE nutriscore_grade IS NOT NULL
GROUP BY category, lower(nutriscore_grade)
ORDER BY category ASC NULLS FIRST, nutriscore_grade ASC NULLS FIRST
