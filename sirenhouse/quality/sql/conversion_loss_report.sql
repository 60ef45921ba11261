WITH $typed_raw,
conversions AS (
    SELECT run_id, bronze_id,
           unnest(['unit_notified_by_dispatch_dt', 'unit_arrived_on_scene_dt', 'unit_arrived_to_patient_dt',
                   'unit_left_scene_dt', 'patient_arrived_destination_dt', 'provider_to_scene_mins',
                   'provider_to_destination_mins']) AS field_name,
           unnest([raw.unit_notified_by_dispatch_dt, raw.unit_arrived_on_scene_dt, raw.unit_arrived_to_patient_dt,
                   raw.unit_left_scene_dt, raw.patient_arrived_destination_dt, raw.provider_to_scene_mins,
                   raw.provider_to_destination_mins]) AS text,
           unnest([unit_notified_by_dispatch_dttm IS NULL, unit_arrived_on_scene_dttm IS NULL,
                   unit_arrived_to_patient_dttm IS NULL, unit_left_scene_dttm IS NULL,
                   patient_arrived_destination_dttm IS NULL, provider_to_scene_mins IS NULL,
                   provider_to_destination_mins IS NULL]) AS is_null
    FROM typed_rows
    WHERE error_type IS NULL
)
SELECT run_id, field_name, count(*) FILTER (trim(text, ' ') <> '') AS filled_rows,
       count(*) FILTER (trim(text, ' ') <> '' AND is_null) AS lost_rows,
       lost_rows / nullif(filled_rows, 0) AS lost_share,
       min(bronze_id) FILTER (trim(text, ' ') <> '' AND is_null) AS first_bronze_id
FROM conversions
GROUP BY run_id, field_name
