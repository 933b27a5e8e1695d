-- standalone
SELECT log_id, step_name, input_count, output_count, rejected_count,
       CASE WHEN input_count > 0 AND output_count IS NOT NULL
            THEN ((20000 * output_count + input_count) // (2 * input_count)) / 100.0 END AS validity_pct
FROM run_log
ORDER BY timestamp DESC
