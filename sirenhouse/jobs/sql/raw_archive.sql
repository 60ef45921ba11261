WITH $bookmark,
moved AS (
    SELECT r.*, CASE WHEN a.bronze_id IS NULL THEN 'MOVED' WHEN r IS NOT DISTINCT FROM a THEN 'CONFIRMED'
                     ELSE 'REPLACED' END AS outcome
    FROM ems_raw r LEFT JOIN ems_raw_archive a ON a.bronze_id = r.bronze_id
    WHERE r.bronze_id <= (SELECT last_id FROM bookmark)
),
raw_rows AS (
    SELECT *, list_value(*COLUMNS(
        * EXCLUDE (bronze_id, run_id, file_name, load_utc, source_row_num, outcome, place))) AS fields
    FROM (
        SELECT *, 'ARCHIVE' AS place FROM moved
        UNION ALL
        SELECT *, 'UNTOUCHED', 'ARCHIVE' FROM ems_raw_archive WHERE bronze_id NOT IN (SELECT bronze_id FROM moved)
        UNION ALL
        SELECT *, 'UNTOUCHED', 'RAW' FROM ems_raw WHERE bronze_id NOT IN (SELECT bronze_id FROM moved))
),
$typed_rows
SELECT
    raw.place, bronze_id, run_id, source_row_num, date_trunc('month', raw.load_utc)::DATE AS load_month, record_hash,
    (len(raw.fields) - list_count(raw.fields))::INTEGER AS null_fields,
    coalesce(list_sum(list_transform(raw.fields, lambda f: length(f))), 0)::BIGINT AS raw_length,
    raw.outcome,
    greatest((SELECT coalesce(max(last_bronze_id), 0) FROM load_marks WHERE job_name = 'raw_archive'),
             (SELECT max(bronze_id) FROM moved)) AS archive_mark
FROM typed_rows
