WITH $bookmark,
raw_rows AS (SELECT * FROM ems_raw WHERE bronze_id <= (SELECT last_id FROM bookmark)),
$typed_rows,
$silver_additions
SELECT bronze_id, if(error_type IS NULL, 'CLEAN', 'REJECT') AS layer, run_id, source_row_num, error_type, record_hash
FROM (FROM new_clean UNION ALL FROM new_rejects)
