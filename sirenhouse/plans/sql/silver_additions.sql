-- new_clean and new_rejects: what typed_rows add to the stored silver tables.
new_clean AS (
    SELECT * FROM typed_rows
    WHERE error_type IS NULL AND record_hash NOT IN (SELECT record_hash FROM ems_clean)
    QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY record_hash)
),
new_rejects AS (
    SELECT * FROM typed_rows t
    WHERE error_type IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM ems_reject r WHERE r.run_id = t.run_id AND r.source_row_num = t.source_row_num)
    QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY run_id, source_row_num)
)
