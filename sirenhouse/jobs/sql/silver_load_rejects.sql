WITH $silver_increment
SELECT
    bronze_id,
    bronze_id - (SELECT min(bronze_id) FROM raw_rows)
        + (SELECT greatest(max(reject_id), 0) + 1 FROM ems_reject) AS reject_id,
    run_id, file_name, source_row_num, error_type,
    'Row rejected in silver validation. BronzeId=' || bronze_id AS error_message,
    raw.incident_dt, raw.incident_county, raw.primary_symptom, raw.provider_type_service_level
FROM new_rejects
