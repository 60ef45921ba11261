WITH $bookmark,
$landed_rows,
raw_rows AS (
    SELECT *, false AS is_landed FROM ems_raw WHERE bronze_id > (SELECT last_id FROM bookmark)
    UNION ALL BY NAME
    SELECT row_number() OVER (ORDER BY file_name, source_row_num) AS bronze_id, *, true AS is_landed FROM loaded_rows
),
$typed_rows,
known AS (
    SELECT record_hash FROM ems_clean
    UNION SELECT record_hash FROM typed_rows WHERE NOT raw.is_landed AND error_type IS NULL
)
SELECT
    file_name, source_row_num, record_hash,
    CASE
        WHEN error_type IS NOT NULL THEN 'REJECTED'
        WHEN record_hash IN (FROM known) THEN 'KNOWN'
        WHEN bronze_id > min(bronze_id) OVER (PARTITION BY record_hash) THEN 'REPEAT'
        ELSE 'NEW'
    END AS outcome,
    error_type IS NULL OR record_hash IN (FROM known UNION SELECT record_hash FROM fact_encounter) AS published
FROM typed_rows
WHERE raw.is_landed
