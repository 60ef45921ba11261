SELECT layer, id AS removed_id, min(id) OVER (PARTITION BY layer, record_hash) AS kept_id, record_hash, run_id
FROM (SELECT 'CLEAN' AS layer, silver_id AS id, record_hash, run_id FROM ems_clean
      UNION ALL
      SELECT 'FACT', encounter_key, record_hash, run_id FROM fact_encounter)
QUALIFY id <> kept_id
