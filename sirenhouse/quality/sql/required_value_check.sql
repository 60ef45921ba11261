WITH clean AS (
    SELECT silver_id AS id,
           COLUMNS('run_id|file_name|source_row_num|incident_dttm|incident_county|_flg|record_hash')::VARCHAR
    FROM ems_clean
),
facts AS (
    SELECT encounter_key AS id,
           COLUMNS(lambda c: regexp_matches(c, 'run_id|file_name|source_row|_flg|record_hash|incident_date_key')
                             OR c LIKE '%key' AND c NOT LIKE '%date_key' AND c <> 'encounter_key')::VARCHAR
    FROM fact_encounter
),
checked_columns AS (
    SELECT 'ems_clean' AS table_name, column_name FROM (DESCRIBE FROM clean)
    UNION ALL SELECT 'fact_encounter', column_name FROM (DESCRIBE FROM facts)
),
cells AS (
    SELECT 'ems_clean' AS table_name, * FROM clean UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE id)))
    UNION ALL
    SELECT 'fact_encounter', * FROM facts UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(* EXCLUDE id)))
),
judged AS (
    SELECT *, CASE
        WHEN column_name LIKE '%flg' THEN v NOT IN ('Y', 'N')
        WHEN column_name = 'record_hash' THEN NOT regexp_full_match(concat(v), '[0-9A-F]{64}')
        ELSE trim(concat(v), ' ') = '' END AS violates
    FROM cells
)
SELECT table_name, column_name, count(id) AS checked_rows, count(*) FILTER (violates) AS violations,
       min(id) FILTER (violates) AS first_id
FROM checked_columns LEFT JOIN judged USING (table_name, column_name)
WHERE column_name <> 'id'
GROUP BY table_name, column_name
