SELECT CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE is_healthy_score IS DISTINCT FROM 1) AS BIGINT) AS violations,
       count(*) FILTER (WHERE is_healthy_score IS DISTINCT FROM 1) = 0 AS passed
FROM all_kpi WHERE lower(nutriscore_grade) = 'a'
