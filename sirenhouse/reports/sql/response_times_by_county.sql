WITH $star,
measures AS (
    SELECT county_name, date_trunc('month', incident_date)::DATE AS month_start,
           unnest(['SCENE', 'DESTINATION']) AS measure_name,
           unnest([provider_to_scene_mins, provider_to_destination_mins]) AS mins
    FROM star WHERE incident_date IS NOT NULL
)
SELECT county_name, month_start, measure_name, count(*) AS measured, min(mins) AS min_mins,
       quantile_disc(mins, 0.5) AS median_mins, quantile_disc(mins, 0.9) AS p90_mins, max(mins) AS max_mins,
       avg(mins) AS avg_mins
FROM measures
WHERE mins IS NOT NULL
GROUP BY ALL
