WITH unpublished AS (
    SELECT arg_min(run_id, silver_id) AS run_id FROM ems_clean
    WHERE record_hash NOT IN (SELECT record_hash FROM fact_encounter)
    GROUP BY record_hash
)
SELECT
    run_id,
    (SELECT count(*) FROM fact_encounter f WHERE f.run_id = r.run_id) AS facts_before,
    (SELECT count(*) FROM unpublished u WHERE u.run_id = r.run_id) AS facts_added,
    (SELECT count(incident_dttm) FROM ems_clean c WHERE c.run_id = r.run_id) AS summary_incidents,
    0::BIGINT AS added_orphans
FROM (SELECT run_id FROM ems_clean UNION SELECT run_id FROM fact_encounter) r
