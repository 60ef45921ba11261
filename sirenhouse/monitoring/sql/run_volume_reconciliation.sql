WITH $bookmark,
$typed_raw,
fates AS (
    SELECT lower(run_id) AS run, CASE
        WHEN (run, source_row_num) IN (SELECT (lower(run_id), source_row_num) FROM ems_clean) THEN 'clean'
        WHEN (run, source_row_num) IN (SELECT (lower(run_id), source_row_num) FROM ems_reject) THEN 'rejected'
        WHEN bronze_id > (SELECT last_id FROM bookmark) THEN 'waiting'
        WHEN record_hash IN (SELECT record_hash FROM ems_clean) THEN 'duplicate'
        ELSE 'lost' END AS fate
    FROM typed_rows
),
runs AS (
    SELECT run AS run_id, count(*) AS rows_raw, count(*) FILTER (fate = 'clean') AS rows_clean,
           count(*) FILTER (fate = 'rejected') AS rows_rejected, count(*) FILTER (fate = 'waiting') AS rows_waiting,
           count(*) FILTER (fate = 'duplicate') AS rows_duplicate, count(*) FILTER (fate = 'lost') AS rows_lost,
           (SELECT max(rows_bronze) FROM run_audit a WHERE lower(a.run_id) = run) AS rows_audited
    FROM fates
    GROUP BY run
)
SELECT *, coalesce(rows_lost = 0 AND rows_audited = rows_raw, false) AS balanced FROM runs
