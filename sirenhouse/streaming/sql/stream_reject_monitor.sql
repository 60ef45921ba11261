WITH $typed_raw
SELECT
    date_trunc('hour', raw.load_utc) AS load_hour,
    count(*) AS rows_in,
    count(*) FILTER (error_type = 'INVALID_INCIDENT_DT') AS bad_incident_dt,
    count(*) FILTER (error_type = 'MISSING_COUNTY') AS missing_county,
    count(*) FILTER (error_type = 'INVALID_INJURY_FLG') AS bad_injury_flg,
    count(*) FILTER (error_type = 'INVALID_NALOXONE_FLG') AS bad_naloxone_flg,
    count(*) FILTER (error_type = 'INVALID_MED_GIVEN_FLG') AS bad_medication_flg,
    count(error_type) / rows_in AS reject_rate,
    count(error_type) * 20 > rows_in AS alert
FROM typed_rows
GROUP BY 1
