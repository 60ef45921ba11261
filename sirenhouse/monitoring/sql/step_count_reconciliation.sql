WITH stored AS (
    SELECT lower(run_id) AS run_id, 'CLEAN' AS layer FROM ems_clean
    UNION ALL SELECT lower(run_id), 'REJECT' FROM ems_reject
    UNION ALL SELECT lower(run_id), 'FACT' FROM fact_encounter
),
counts AS (
    SELECT
        run_id, layer,
        (SELECT sum(coalesce(if(l.layer = 'REJECT', rows_reject, rows_out), 0)) FROM run_step_log s
         WHERE lower(s.run_id) = r.run_id AND step_status = 'SUCCESS'
           AND step_name = if(l.layer = 'FACT', 'GOLD_LOAD', 'SILVER_LOAD'))::BIGINT AS logged_rows,
        (SELECT count(*) FROM stored s WHERE s.run_id = r.run_id AND s.layer = l.layer) AS stored_rows
    FROM (SELECT run_id FROM stored UNION SELECT lower(run_id) FROM run_step_log) r,
         unnest(['CLEAN', 'REJECT', 'FACT']) l(layer)
)
SELECT *, CASE
    WHEN logged_rows IS NULL AND stored_rows = 0 THEN 'NOT_RUN'
    WHEN logged_rows IS NULL THEN 'UNLOGGED'
    WHEN logged_rows = stored_rows THEN 'MATCH'
    WHEN stored_rows = 0 THEN 'ABSENT'
    ELSE 'MISMATCH' END AS verdict
FROM counts
