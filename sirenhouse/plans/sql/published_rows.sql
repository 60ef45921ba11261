-- published_rows: the first row of each record in clean_rows, as its fact reads back through the dimensions.
first_rows AS (
    SELECT *,
        concat(chief_complaint_dispatch, chief_complaint_anatomic_loc) = '' AS no_complaint,
        concat(primary_symptom, provider_impression_primary) = '' AS no_symptom,
        concat(provider_type_structure, provider_type_service, provider_type_service_level) = '' AS no_provider
    FROM clean_rows
    QUALIFY silver_id = min(silver_id) OVER (PARTITION BY record_hash)
),
published_rows AS (
    SELECT
        record_hash,
        silver_id,
        strftime(incident_dttm, '%Y%m%d')::INTEGER AS incident_date_key,
        strftime(unit_notified_by_dispatch_dttm, '%Y%m%d')::INTEGER AS unit_notified_date_key,
        strftime(unit_arrived_on_scene_dttm, '%Y%m%d')::INTEGER AS arrived_scene_date_key,
        strftime(unit_arrived_to_patient_dttm, '%Y%m%d')::INTEGER AS arrived_patient_date_key,
        strftime(unit_left_scene_dttm, '%Y%m%d')::INTEGER AS left_scene_date_key,
        strftime(patient_arrived_destination_dttm, '%Y%m%d')::INTEGER AS arrived_destination_date_key,
        coalesce(nullif(incident_county, ''), 'UNKNOWN') AS incident_county,
        if(no_complaint, 'UNKNOWN', nullif(chief_complaint_dispatch, '')) AS chief_complaint_dispatch,
        if(no_complaint, 'UNKNOWN', nullif(chief_complaint_anatomic_loc, '')) AS chief_complaint_anatomic_loc,
        if(no_symptom, 'UNKNOWN', nullif(primary_symptom, '')) AS primary_symptom,
        if(no_symptom, 'UNKNOWN', nullif(provider_impression_primary, '')) AS provider_impression_primary,
        coalesce(nullif(disposition_ed, ''), 'UNKNOWN') AS disposition_ed,
        coalesce(nullif(disposition_hospital, ''), 'UNKNOWN') AS disposition_hospital,
        coalesce(nullif(destination_type, ''), 'UNKNOWN') AS destination_type,
        if(no_provider, 'UNKNOWN', nullif(provider_type_structure, '')) AS provider_type_structure,
        if(no_provider, 'UNKNOWN', nullif(provider_type_service, '')) AS provider_type_service,
        if(no_provider, 'UNKNOWN', nullif(provider_type_service_level, '')) AS provider_type_service_level,
        provider_to_scene_mins, provider_to_destination_mins,
        injury_flg, naloxone_given_flg, medication_given_other_flg,
        run_id, file_name, source_row_num AS source_row_number
    FROM first_rows
)
