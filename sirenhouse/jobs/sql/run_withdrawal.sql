WITH $bookmark,
$raw_history,
$star,
named AS (SELECT lower(run_id) FROM run_requests WHERE action = 'WITHDRAW'),
raw_rows AS (
    FROM raw_history WHERE bronze_id <= (SELECT last_id FROM bookmark) AND lower(run_id) NOT IN (FROM named)
),
$typed_rows,
stored AS (
    SELECT *, lower(run_id) IN (FROM named) AS is_removed
    FROM (
        SELECT 'CLEAN' AS layer, silver_id AS id, run_id, record_hash, source_row_num, incident_county FROM ems_clean
        UNION ALL SELECT 'REJECT', reject_id, run_id, NULL, source_row_num, NULL FROM ems_reject
        UNION ALL SELECT 'FACT', encounter_key, run_id, record_hash, source_row_number, county_name FROM star)
),
-- A row that stays comes before one that is loaded again.
clean_candidates AS (
    SELECT 1 AS preference, id, record_hash, run_id, source_row_num, incident_county
    FROM stored WHERE layer = 'CLEAN' AND NOT is_removed
    UNION ALL
    SELECT 2, bronze_id, record_hash, run_id, source_row_num, incident_county FROM typed_rows WHERE error_type IS NULL
),
successors AS (
    FROM (
        SELECT 'CLEAN' AS layer, * FROM clean_candidates
        UNION ALL
        SELECT 'FACT', * REPLACE (coalesce(nullif(incident_county, ''), 'UNKNOWN') AS incident_county)
        FROM clean_candidates
        UNION ALL
        SELECT 'FACT', 0, id, record_hash, run_id, source_row_num, incident_county
        FROM stored WHERE layer = 'FACT' AND NOT is_removed)
    QUALIFY row_number() OVER (PARTITION BY layer, record_hash ORDER BY preference, id) = 1
)
SELECT r.layer, r.id AS removed_id, r.run_id, r.record_hash,
       s.run_id AS successor_run_id, s.source_row_num AS successor_row_num, s.incident_county AS successor_county
FROM stored r LEFT JOIN successors s USING (layer, record_hash)
WHERE is_removed
