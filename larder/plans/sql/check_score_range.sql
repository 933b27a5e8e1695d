SELECT min(completeness_score) AS min_score, max(completeness_score) AS max_score,
       coalesce(min(completeness_score) >= 0 AND max(completeness_score) <= 1, min(completeness_score) IS NULL) AS passed
FROM all_kpi
