WITH clean_rows AS (SELECT * FROM ems_clean WHERE record_hash NOT IN (SELECT record_hash FROM fact_encounter)),
$published_rows
SELECT
    record_hash,
    silver_id - (SELECT min(silver_id) FROM ems_clean)
        + (SELECT greatest(max(encounter_key), 0) + 1 FROM fact_encounter) AS encounter_key,
    * EXCLUDE (record_hash, silver_id)
FROM published_rows
