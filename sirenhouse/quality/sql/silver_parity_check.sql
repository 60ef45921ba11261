WITH $raw_history,
raw_rows AS (
    FROM raw_history QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY lower(run_id), source_row_num)
),
$typed_rows,
stored AS (
    SELECT 'CLEAN' AS layer, silver_id AS stored_id, run_id, source_row_num, NULL AS error_type, to_json(c) AS content
    FROM ems_clean c
    UNION ALL
    SELECT 'REJECT', reject_id, run_id, source_row_num, error_type, NULL FROM ems_reject
),
compared AS (
    SELECT
        layer, stored_id, bronze_id, record_hash AS source_hash, t.error_type AS source_error, s.error_type,
        CASE WHEN layer = 'CLEAN' AND bronze_id IS NOT NULL AND t.error_type IS NULL THEN coalesce(array_to_string(
            list_filter(json_keys(s.content), lambda name:
                NOT list_contains(['silver_id', 'run_id', 'file_name', 'load_utc', 'source_row_num'], name)
                AND (s.content ->> name) IS DISTINCT FROM (t.content ->> name)),
            ','), '') END AS differing
    FROM stored s
    LEFT JOIN (SELECT *, to_json(typed_rows) AS content FROM typed_rows) t
        ON lower(t.run_id) = lower(s.run_id) AND t.source_row_num = s.source_row_num
)
SELECT
    * EXCLUDE (error_type),
    CASE
        WHEN bronze_id IS NULL THEN 'NO_SOURCE'
        WHEN (layer = 'CLEAN') <> (source_error IS NULL) THEN 'OTHER_LAYER'
        WHEN differing <> '' OR error_type <> source_error THEN 'DIFFERENT'
        ELSE 'SAME'
    END AS verdict
FROM compared
