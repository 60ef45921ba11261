WITH $typed_raw,
traced AS (
    SELECT run_id, record_hash, first(run_id) OVER (PARTITION BY record_hash ORDER BY bronze_id) AS origin_run_id,
           count(*) OVER (PARTITION BY run_id) AS run_rows
    FROM typed_rows
)
SELECT run_id, origin_run_id, count(*) AS shared_rows, count(DISTINCT record_hash) AS shared_records, run_rows,
       shared_rows / run_rows AS shared_share, run_id NOT IN (SELECT origin_run_id FROM traced) AS nothing_new
FROM traced
WHERE run_id <> origin_run_id
GROUP BY run_id, origin_run_id, run_rows
