WITH $typed_raw
SELECT record_hash, * EXCLUDE (raw, error_type, record_hash)
FROM typed_rows
WHERE error_type IS NULL
QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY record_hash)
