WITH $typed_raw
SELECT * EXCLUDE (raw, run_id, file_name, source_row_num, record_hash) FROM typed_rows
