WITH runs AS (
    SELECT
        run AS run_id,
        (SELECT run_status FROM run_audit a
            WHERE lower(a.run_id) = run ORDER BY started_utc DESC, a.run_id DESC LIMIT 1)
            AS bronze_status,
        (SELECT step_status FROM run_step_log s WHERE lower(s.run_id) = run AND step_name = 'SILVER_LOAD'
         ORDER BY started_utc DESC, step_log_id DESC LIMIT 1) AS silver_status,
        (SELECT step_status FROM run_step_log s WHERE lower(s.run_id) = run AND step_name = 'GOLD_LOAD'
         ORDER BY started_utc DESC, step_log_id DESC LIMIT 1) AS gold_status,
        (SELECT count(*) FROM run_step_log s WHERE lower(s.run_id) = run) AS attempts,
        (SELECT count(*) FROM run_step_log s WHERE lower(s.run_id) = run AND step_status = 'FAILED') AS failed_attempts
    FROM (SELECT lower(run_id) AS run FROM run_audit UNION SELECT lower(run_id) FROM run_step_log)
)
SELECT *, CASE
    WHEN bronze_status IS NULL THEN 'CHECK_AUDIT'
    WHEN bronze_status <> 'SUCCESS' THEN 'RELOAD_FILE'
    WHEN concat(silver_status) <> 'SUCCESS' THEN 'RUN_SILVER'
    WHEN concat(gold_status) <> 'SUCCESS' THEN 'RUN_GOLD'
    ELSE 'NONE' END AS next_action
FROM runs
