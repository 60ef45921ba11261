WITH traces AS (
    SELECT run_id, source_row_num, bronze_id, incident_county FROM ems_raw
    UNION ALL BY NAME SELECT run_id, source_row_num, silver_id, record_hash FROM ems_clean
    UNION ALL BY NAME SELECT run_id, source_row_num, reject_id, error_type FROM ems_reject
    UNION ALL BY NAME
    SELECT run_id, source_row_number AS source_row_num, encounter_key, incident_date_key FROM fact_encounter
)
SELECT
    run AS run_id, source_row_num, count(source_row_num) AS stored_rows,
    min(t.bronze_id) AS bronze_id, min(t.silver_id) AS silver_id, min(t.reject_id) AS reject_id,
    min(t.encounter_key) AS encounter_key,
    arg_min_null(t.incident_county, t.bronze_id) AS raw_county,
    arg_min_null(t.record_hash, t.silver_id) AS record_hash,
    arg_min_null(t.error_type, t.reject_id) AS error_type,
    arg_min_null(t.incident_date_key, t.encounter_key) AS incident_date_key,
    (SELECT count(incident_dttm) FROM ems_clean c WHERE lower(c.run_id) = run) AS summary_incidents
FROM (SELECT DISTINCT lower(run_id) AS run FROM run_requests WHERE action = 'INSPECT')
LEFT JOIN traces t ON lower(t.run_id) = run
GROUP BY run, source_row_num
