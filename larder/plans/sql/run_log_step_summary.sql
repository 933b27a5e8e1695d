-- standalone
SELECT step_name, CAST(count(*) AS BIGINT) AS logged,
       CAST(sum(rejected_count) AS BIGINT) AS total_rejected,
       ((2 * sum(v) + count(v)) // (2 * count(v))) / 100.0 AS mean_validity_pct,
       max(timestamp) AS last_logged
FROM (
    SELECT step_name, rejected_count, timestamp,
           CASE WHEN input_count > 0 AND output_count IS NOT NULL
                THEN (20000 * output_count + input_count) // (2 * input_count) END AS v
    FROM run_log
)
GROUP BY step_name
