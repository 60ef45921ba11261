WITH timed AS (
    SELECT *, list_transform(
        [incident_dttm, unit_notified_by_dispatch_dttm, unit_arrived_on_scene_dttm, unit_arrived_to_patient_dttm,
         unit_left_scene_dttm, patient_arrived_destination_dttm],
        lambda time: epoch(date_trunc('second', time))::BIGINT) AS t
    FROM ems_clean
)
SELECT silver_id, 'OUT_OF_ORDER' AS problem, run_id, max(t[i] - t[j]) AS gap_secs
FROM timed, range(1, 7) earlier(i), range(1, 7) later(j)
WHERE i < j AND t[i] > t[j]
GROUP BY silver_id, run_id
UNION ALL
SELECT silver_id, 'SCENE_MINS', run_id, 60 * provider_to_scene_mins::BIGINT - (t[3] - t[2]) AS gap
FROM timed WHERE abs(gap) > 120
UNION ALL
SELECT silver_id, 'DESTINATION_MINS', run_id, 60 * provider_to_destination_mins::BIGINT - (t[6] - t[5]) AS gap
FROM timed WHERE abs(gap) > 120
