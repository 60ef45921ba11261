-- clean_value_lists: each clean row with its 22 typed values as a list of text.
clean_value_lists AS (
    SELECT *, [incident_dttm::VARCHAR, incident_county, chief_complaint_dispatch, chief_complaint_anatomic_loc,
               primary_symptom, provider_impression_primary, disposition_ed, disposition_hospital, destination_type,
               provider_type_structure, provider_type_service, provider_type_service_level,
               provider_to_scene_mins::VARCHAR, provider_to_destination_mins::VARCHAR,
               unit_notified_by_dispatch_dttm::VARCHAR, unit_arrived_on_scene_dttm::VARCHAR,
               unit_arrived_to_patient_dttm::VARCHAR, unit_left_scene_dttm::VARCHAR,
               patient_arrived_destination_dttm::VARCHAR, injury_flg, naloxone_given_flg,
               medication_given_other_flg] AS typed
    FROM ems_clean
)
