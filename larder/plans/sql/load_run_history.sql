-- standalone
WITH steps AS (
    SELECT *, sum(CASE WHEN step_name = '1_SILVER_CLEANING' THEN 1 ELSE 0 END)
                  OVER (PARTITION BY job_name ORDER BY "timestamp", step_name, log_id ROWS UNBOUNDED PRECEDING) AS run,
           row_number() OVER (PARTITION BY job_name ORDER BY "timestamp", step_name, log_id) AS place
    FROM run_log
    WHERE "timestamp" IS NOT NULL
      AND step_name IN ('1_SILVER_CLEANING', '2_DIM_TIME', '3_DIM_BRAND', '4_DIM_CATEGORY', '5_DIM_COUNTRY', '6_DIM_PRODUCT', '7_FACT_NUTRITION')
),
runs AS (
    SELECT job_name, run, min(place) AS first_place, min("timestamp") AS started, max("timestamp") AS finished,
           list(DISTINCT step_name) AS seen, count(*) AS n, count(DISTINCT step_name) AS kinds,
           max(CASE WHEN step_name = '7_FACT_NUTRITION' THEN place END) AS last_fact,
           max(CASE WHEN step_name = '1_SILVER_CLEANING' THEN input_count END) AS read
    FROM steps GROUP BY job_name, run
)
SELECT s.log_id AS run_id, r.job_name, r.started, r.finished,
       list_filter(['1_SILVER_CLEANING', '2_DIM_TIME', '3_DIM_BRAND', '4_DIM_CATEGORY', '5_DIM_COUNTRY', '6_DIM_PRODUCT', '7_FACT_NUTRITION'], lambda x: NOT list_contains(r.seen, x)) AS missing_steps,
       CAST(r.n - r.kinds AS BIGINT) AS repeated_rows,
       CASE WHEN r.read > 0 THEN ((2 * CAST(f.output_count AS HUGEINT) * 10000 + r.read) // (2 * r.read)) / 100.0 END AS loaded_pct
FROM runs r
JOIN steps s ON s.job_name IS NOT DISTINCT FROM r.job_name AND s.place = r.first_place
LEFT JOIN steps f ON f.job_name IS NOT DISTINCT FROM r.job_name AND f.place = r.last_fact
