WITH $load_sizes
SELECT 'SILVER_LOAD' AS step_name, 1 AS attempt_no, 1::BIGINT AS step_log_id, 'SUCCESS' AS step_status,
       waiting AS rows_in, more_clean AS rows_out, more_rejects AS rows_reject
FROM load_sizes
UNION ALL
SELECT 'GOLD_LOAD', 1, 2, 'FAILED', 0, 0, 0
UNION ALL
SELECT 'GOLD_LOAD', 2, 3, 'SUCCESS', clean + more_clean, facts_from_old + facts_from_new, 0 FROM load_sizes
