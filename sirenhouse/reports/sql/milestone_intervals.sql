WITH timed AS (
    SELECT incident_county, list_transform(
        [incident_dttm, unit_notified_by_dispatch_dttm, unit_arrived_on_scene_dttm, unit_arrived_to_patient_dttm,
         unit_left_scene_dttm, patient_arrived_destination_dttm],
        lambda time: epoch(date_trunc('second', time))::BIGINT) AS t
    FROM ems_clean
),
legs AS (
    SELECT incident_county, unnest(['DISPATCH', 'TRAVEL', 'ACCESS', 'ON_SCENE', 'TRANSPORT']) AS leg,
           unnest([t[2] - t[1], t[3] - t[2], t[4] - t[3], t[5] - t[4], t[6] - t[5]]) AS secs
    FROM timed
)
SELECT incident_county, leg, count(*) FILTER (secs >= 0) AS measured, count(*) FILTER (secs < 0) AS negative_legs,
       quantile_disc(secs, 0.5) FILTER (secs >= 0) AS median_secs,
       quantile_disc(secs, 0.9) FILTER (secs >= 0) AS p90_secs
FROM legs
WHERE secs IS NOT NULL
GROUP BY ALL
