WITH $typed_raw
SELECT bronze_id, 'CLEAN' AS layer, run_id, source_row_num, error_type, record_hash, incident_dttm, incident_county
FROM typed_rows
WHERE error_type IS NULL
QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY record_hash)
UNION ALL
SELECT bronze_id, 'REJECT', run_id, source_row_num, error_type, NULL, NULL, NULL
FROM typed_rows
WHERE error_type IS NOT NULL
QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY run_id, source_row_num)
