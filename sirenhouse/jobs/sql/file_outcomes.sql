-- file_outcomes: what each file leaves in an empty warehouse.
$landed_rows,
raw_rows AS (
    SELECT row_number() OVER (ORDER BY file_name, source_row_num) AS bronze_id, file_name AS run_id, * FROM loaded_rows
),
$typed_rows,
judged AS (
    SELECT *, error_type IS NULL AND bronze_id = min(bronze_id) OVER (PARTITION BY record_hash) AS is_clean
    FROM typed_rows
),
file_outcomes AS (
    SELECT
        file_name,
        if(file_name IN (SELECT file_name FROM overwide_values), 'FAILED', 'SUCCESS') AS run_status,
        count(bronze_id) AS rows_bronze,
        count(error_type) AS rows_rejected,
        count(*) FILTER (is_clean) AS rows_clean,
        count(*) FILTER (error_type IS NULL AND NOT is_clean) AS rows_duplicate,
        count(*) FILTER (is_clean) AS rows_fact,
        count(DISTINCT (incident_dttm::DATE, incident_county)) FILTER (is_clean) AS summary_rows,
        count(*) FILTER (is_clean AND injury_flg = 'Y') AS injury_yes,
        count(*) FILTER (is_clean AND naloxone_given_flg = 'Y') AS naloxone_yes
    FROM (SELECT DISTINCT file_name FROM feed_lines) LEFT JOIN judged USING (file_name)
    GROUP BY file_name
)
