WITH $typed_raw
SELECT
    silver_id, lower(c.run_id) AS run_id, file_name, source_row_num,
    (SELECT min(bronze_id) FROM ems_raw r
        WHERE lower(r.run_id) = lower(c.run_id) AND r.source_row_num = c.source_row_num)
        AS bronze_id,
    (SELECT min(encounter_key) FROM fact_encounter f WHERE f.record_hash = c.record_hash) AS encounter_key,
    (SELECT min(started_utc) FROM run_audit a WHERE lower(a.run_id) = lower(c.run_id)) AS run_started_utc,
    (SELECT count(*) FROM typed_rows t
     WHERE t.record_hash = c.record_hash AND lower(t.run_id) <> lower(c.run_id) AND t.raw.load_utc > c.load_utc)
        AS later_deliveries
FROM ems_clean c
