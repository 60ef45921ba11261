-- star: every fact with its dates and the values of its members.
fact_dates AS (
    SELECT *, list_transform(
        [incident_date_key, unit_notified_date_key, arrived_scene_date_key, arrived_patient_date_key,
         left_scene_date_key, arrived_destination_date_key],
        lambda k: CASE WHEN k BETWEEN 10000 AND 99999999
                       THEN TRY_CAST(printf('%04d-%02d-%02d', k // 10000, k // 100 % 100, k % 100) AS DATE) END)
                           AS dates
    FROM fact_encounter
),
star AS (
    SELECT
        f.encounter_key,
        dates[1] AS incident_date, dates[2] AS unit_notified_date, dates[3] AS arrived_scene_date,
        dates[4] AS arrived_patient_date, dates[5] AS left_scene_date, dates[6] AS arrived_destination_date,
        coalesce(county.member_name, 'UNKNOWN') AS county_name,
        if(c.complaint_key IS NULL, 'UNKNOWN', c.chief_complaint_dispatch) AS chief_complaint_dispatch,
        if(c.complaint_key IS NULL, 'UNKNOWN', c.chief_complaint_anatomic_loc) AS chief_complaint_anatomic_loc,
        if(s.symptom_key IS NULL, 'UNKNOWN', s.primary_symptom) AS primary_symptom,
        if(s.symptom_key IS NULL, 'UNKNOWN', s.provider_impression_primary) AS provider_impression_primary,
        coalesce(ed.member_name, 'UNKNOWN') AS disposition_ed,
        coalesce(hospital.member_name, 'UNKNOWN') AS disposition_hospital,
        coalesce(destination.member_name, 'UNKNOWN') AS destination_type,
        if(p.provider_key IS NULL, 'UNKNOWN', p.provider_type_structure) AS provider_type_structure,
        if(p.provider_key IS NULL, 'UNKNOWN', p.provider_type_service) AS provider_type_service,
        if(p.provider_key IS NULL, 'UNKNOWN', p.provider_type_service_level) AS provider_type_service_level,
        provider_to_scene_mins, provider_to_destination_mins, injury_flg, naloxone_given_flg,
        medication_given_other_flg, run_id, file_name, source_row_number, record_hash
    FROM fact_dates f
    LEFT JOIN dim_lookup county ON county.dim_name = 'county' AND county.member_key = f.county_key
    LEFT JOIN dim_lookup ed ON ed.dim_name = 'disposition' AND ed.member_key = f.disposition_ed_key
    LEFT JOIN dim_lookup hospital
        ON hospital.dim_name = 'disposition' AND hospital.member_key = f.disposition_hospital_key
    LEFT JOIN dim_lookup destination
        ON destination.dim_name = 'destination_type' AND destination.member_key = f.destination_type_key
    LEFT JOIN dim_complaint c ON c.complaint_key = f.complaint_key
    LEFT JOIN dim_symptom s ON s.symptom_key = f.symptom_key
    LEFT JOIN dim_provider p ON p.provider_key = f.provider_key
)
