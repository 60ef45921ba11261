WITH latest AS (
    SELECT lower(run_id) AS run, step_name, step_status, error_message FROM run_step_log
    QUALIFY row_number() OVER (PARTITION BY lower(run_id), step_name ORDER BY started_utc DESC, step_log_id DESC) = 1
),
failures AS (
    SELECT * FROM latest WHERE step_status = 'FAILED' AND step_name IN ('SILVER_LOAD', 'GOLD_LOAD')
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY step_name = 'SILVER_LOAD' DESC) = 1
)
SELECT
    a.run_id, a.started_utc,
    greatest(a.ended_utc,
        (SELECT max(ended_utc) FROM run_step_log s WHERE lower(s.run_id) = lower(a.run_id))) AS ended_utc,
    if(f.run IS NULL, a.run_status, 'FAILED') AS run_status,
    a.file_name, a.rows_bronze,
    if(lower(a.run_id) IN (SELECT lower(run_id) FROM run_step_log
        WHERE step_name = 'SILVER_LOAD' AND step_status = 'SUCCESS'),
       (SELECT count(*) FROM ems_reject r WHERE lower(r.run_id) = lower(a.run_id)), a.rows_rejected) AS rows_rejected,
    if(f.run IS NULL, a.error_message, f.error_message) AS error_message
FROM run_audit a LEFT JOIN failures f ON f.run = lower(a.run_id)
