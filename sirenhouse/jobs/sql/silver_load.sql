WITH $silver_increment
SELECT
    bronze_id,
    bronze_id - (SELECT min(bronze_id) FROM raw_rows)
        + (SELECT greatest(max(silver_id), 0) + 1 FROM ems_clean) AS silver_id,
    * EXCLUDE (raw, bronze_id, error_type, record_hash),
    incident_dttm::DATE AS incident_date,
    record_hash
FROM new_clean
