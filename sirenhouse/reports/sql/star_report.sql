WITH $star
SELECT year(incident_date)::INTEGER AS cal_year, quarter(incident_date)::INTEGER AS cal_quarter, county_name,
       chief_complaint_dispatch, provider_type_service_level, destination_type, count(*) AS encounters,
       count(*) FILTER (injury_flg = 'Y') AS injury_yes, count(*) FILTER (naloxone_given_flg = 'Y') AS naloxone_yes,
       count(*) FILTER (medication_given_other_flg = 'Y') AS medication_yes,
       avg(provider_to_scene_mins) AS avg_scene_mins
FROM star
GROUP BY ALL
