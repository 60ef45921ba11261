WITH $typed_raw,
rebuilt AS (
    SELECT * FROM typed_rows WHERE error_type IS NULL QUALIFY bronze_id = min(bronze_id) OVER (PARTITION BY record_hash)
)
SELECT run_id, incident_dttm::DATE AS incident_date, incident_county, count(*) AS total_incidents,
       count(*) FILTER (injury_flg = 'Y') AS injury_yes, count(*) FILTER (naloxone_given_flg = 'Y') AS naloxone_yes,
       count(*) AS fact_rows
FROM rebuilt
GROUP BY 1, 2, 3
