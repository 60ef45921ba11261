WITH $star
SELECT encounter_key, date_trunc('month', incident_date)::DATE AS incident_month,
       isodow(incident_date) >= 6 AS is_weekend,
       * EXCLUDE (encounter_key) RENAME (county_name AS incident_county)
FROM star
