-- standalone
SELECT s.step_name, coalesce(c.n, 0) > 0 AS logged, CAST(coalesce(c.n, 0) AS BIGINT) AS times
FROM (VALUES ('1_SILVER_CLEANING'), ('2_DIM_TIME'), ('3_DIM_BRAND'), ('4_DIM_CATEGORY'),
             ('5_DIM_COUNTRY'), ('6_DIM_PRODUCT'), ('7_FACT_NUTRITION')) AS s(step_name)
LEFT JOIN (SELECT step_name, count(*) AS n FROM run_log GROUP BY step_name) c ON s.step_name = c.step_name
