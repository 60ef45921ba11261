WITH $silver_increment,
batched AS (SELECT *, (row_number() OVER (ORDER BY bronze_id) - 1) // 50000 AS batch_no FROM typed_rows),
kept AS (
    SELECT run_id, record_hash FROM batched
    WHERE error_type IS NULL AND record_hash NOT IN (SELECT record_hash FROM ems_clean)
    QUALIFY batch_no = min(batch_no) OVER (PARTITION BY record_hash)
)
SELECT run_id, count(*) FILTER (is_new) AS clean_added, count(*) FILTER (is_unpublished) AS facts_added
FROM (
    SELECT *, record_hash NOT IN (SELECT record_hash FROM fact_encounter) AS is_unpublished
    FROM (SELECT *, true AS is_new FROM kept UNION ALL SELECT run_id, record_hash, false FROM ems_clean))
WHERE is_new OR is_unpublished
GROUP BY run_id
