WITH $star,
named AS (SELECT lower(run_id) FROM run_requests WHERE action = 'SUMMARISE'),
totals AS (
    SELECT is_fact, run_id, incident_date, incident_county, count(*) AS total_incidents,
           count(*) FILTER (injury_flg = 'Y') AS injury_yes, count(*) FILTER (naloxone_given_flg = 'Y') AS naloxone_yes
    FROM (
        SELECT true AS is_fact, run_id, incident_date, county_name AS incident_county, injury_flg, naloxone_given_flg
        FROM star
        UNION ALL
        SELECT false, run_id, incident_dttm::DATE, coalesce(incident_county, 'UNKNOWN'), injury_flg, naloxone_given_flg
        FROM ems_clean)
    WHERE incident_date IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT t.* EXCLUDE (is_fact), NOT t.is_fact AS rebuilt, earlier.total_incidents AS total_before
FROM totals t
LEFT JOIN (FROM totals WHERE is_fact) earlier USING (run_id, incident_date, incident_county)
WHERE t.is_fact <> (lower(t.run_id) IN (FROM named))
