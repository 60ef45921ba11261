WITH $star,
used AS (
    SELECT *, provider_to_scene_mins AS mins,
           quantile_disc(provider_to_scene_mins, 0.5) OVER (PARTITION BY county_name) AS county_median
    FROM star WHERE provider_to_scene_mins IS NOT NULL AND incident_date IS NOT NULL
)
SELECT provider_type_structure, provider_type_service, provider_type_service_level,
       isodow(incident_date) >= 6 AS is_weekend,
       count(*) AS measured, quantile_disc(mins, 0.5) AS median_mins, quantile_disc(mins, 0.9) AS p90_mins,
       count(*) FILTER (mins > county_median) AS slow, slow / measured AS slow_share
FROM used
GROUP BY 1, 2, 3, 4
