SELECT incident_county, (dayofweek(incident_dttm) + 1)::INTEGER AS day_of_week,
       hour(incident_dttm)::INTEGER AS hour_of_day,
       count(*) AS encounters, count(*) FILTER (naloxone_given_flg = 'Y') AS naloxone_yes,
       count(*) / sum(count(*)) OVER (PARTITION BY incident_county) AS county_share
FROM (SELECT * FROM ems_clean QUALIFY silver_id = min(silver_id) OVER (PARTITION BY record_hash))
WHERE incident_dttm IS NOT NULL
GROUP BY 1, 2, 3
