SELECT run_id, incident_dttm::DATE AS incident_date, coalesce(incident_county, 'UNKNOWN') AS incident_county,
       count(*) AS total_incidents, count(*) FILTER (injury_flg = 'Y') AS injury_yes,
       count(*) FILTER (naloxone_given_flg = 'Y') AS naloxone_yes
FROM ems_clean
WHERE incident_dttm IS NOT NULL
GROUP BY 1, 2, 3
