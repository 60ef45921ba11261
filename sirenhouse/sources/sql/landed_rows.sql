-- landed_rows: the rows of the files in feed_lines. overwide_values lists what fails a file.
landed_lines AS (
    SELECT file_name, line_no, replace(replace(line_text, chr(13), ''), chr(10), '') AS line_text,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM feed_lines
),
landed_fields AS (
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS source_row_num,
           string_split(line_text, ',') AS f
    FROM landed_lines
    WHERE NOT is_header AND line_text <> ''
),
landed_rows AS (
    SELECT
        file_name, source_row_num,
        f[1] AS incident_dt, f[2] AS incident_county, f[3] AS chief_complaint_dispatch,
        f[4] AS chief_complaint_anatomic_loc, f[5] AS primary_symptom, f[6] AS provider_impression_primary,
        f[7] AS disposition_ed, f[8] AS disposition_hospital, f[9] AS injury_flg, f[10] AS naloxone_given_flg,
        f[11] AS medication_given_other_flg, f[12] AS destination_type, f[13] AS provider_type_structure,
        f[14] AS provider_type_service, f[15] AS provider_type_service_level, f[16] AS provider_to_scene_mins,
        f[17] AS provider_to_destination_mins, f[18] AS unit_notified_by_dispatch_dt,
        f[19] AS unit_arrived_on_scene_dt, f[20] AS unit_arrived_to_patient_dt, f[21] AS unit_left_scene_dt,
        CASE WHEN len(f) >= 22 THEN array_to_string(f[22:], ',') END AS patient_arrived_destination_dt
    FROM landed_fields
),
overwide_values AS (
    SELECT file_name, source_row_num, field_name,
           CASE
               WHEN field_name = 'incident_dt' OR field_name LIKE '%flg' THEN 50
               WHEN field_name = 'incident_county' THEN 100
               WHEN field_name LIKE 'chief%' OR field_name LIKE '%primary%' THEN 400
               WHEN field_name IN ('unit_left_scene_dt', 'patient_arrived_destination_dt') THEN 500
               WHEN field_name LIKE 'unit%' OR field_name LIKE '%mins' OR field_name LIKE '%level' THEN 510
               ELSE 200
           END AS max_length,
           length(text)::INTEGER AS actual_length
    FROM (UNPIVOT landed_rows ON COLUMNS(* EXCLUDE (file_name, source_row_num)) INTO NAME field_name VALUE text)
    WHERE actual_length > max_length
),
loaded_rows AS (SELECT * FROM landed_rows WHERE file_name NOT IN (SELECT file_name FROM overwide_values))
