-- typed_rows: each row of raw_rows with its typed values, error_type and record_hash.
-- The untouched row is in `raw`. A flag that is no flag word reads X.
converted AS (
    SELECT
        r AS raw,
        list_transform(
            list_transform(
                [incident_dt, unit_notified_by_dispatch_dt, unit_arrived_on_scene_dt, unit_arrived_to_patient_dt,
                 unit_left_scene_dt, patient_arrived_destination_dt],
                lambda t: upper(trim(t, ' '))),
            lambda t: CASE
                WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,3})?)?')
                    THEN try_strptime(replace(t, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f'])
                WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}( \d\d?:\d\d(:\d\d)?)?')
                    THEN try_strptime(t, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S'])
                WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)? [AP]M')
                    THEN try_strptime(t, ['%m/%d/%Y %I:%M %p', '%m/%d/%Y %I:%M:%S %p'])
            END + INTERVAL 500 MILLISECOND) AS unrounded,
        list_transform(unrounded, lambda t: CASE WHEN year(t) BETWEEN 1 AND 9999
            THEN date_trunc('second', t) END) AS times,
        list_transform(
            [provider_to_scene_mins, provider_to_destination_mins],
            lambda m: CASE WHEN regexp_full_match(m, ' *[+-]?[0-9]+ *')
                THEN TRY_CAST(trim(m, ' ') AS INTEGER) END) AS mins,
        list_transform(
            [injury_flg, naloxone_given_flg, medication_given_other_flg],
            lambda f: CASE
                WHEN upper(trim(f, ' ')) IN ('Y', 'YES', '1', 'TRUE', 'T') THEN 'Y'
                WHEN upper(trim(f, ' ')) IN ('N', 'NO', '0', 'FALSE', 'F') THEN 'N'
                WHEN trim(f, ' ') <> '' THEN 'X'
            END) AS flags,
        array_to_string(list_transform(
            [incident_dt, incident_county, chief_complaint_dispatch, chief_complaint_anatomic_loc, primary_symptom,
             provider_impression_primary, disposition_ed, disposition_hospital, destination_type,
             provider_type_structure, provider_type_service, provider_type_service_level, provider_to_scene_mins,
             provider_to_destination_mins, unit_notified_by_dispatch_dt, unit_arrived_on_scene_dt,
             unit_arrived_to_patient_dt, unit_left_scene_dt, patient_arrived_destination_dt, injury_flg,
             naloxone_given_flg, medication_given_other_flg],
            lambda v: upper(trim(coalesce(v, ''), ' '))), '|') AS content,
        -- DuckDB has no UTF-16 encoder. ASCII only needs zero bytes; for other text the code units are spelled out.
        CASE WHEN strlen(content) = length(content) THEN encode(regexp_replace(content, '(.)', '\1' || chr(0), 'gs'))
        ELSE unhex(array_to_string(list_transform(
            flatten(list_transform(
                list_transform(string_split(content, ''), lambda c: unicode(c)),
                lambda p: CASE WHEN p < 65536 THEN [p] ELSE [55296 + (p - 65536) // 1024, 56320 + p % 1024] END)),
            lambda u: printf('%02X%02X', u % 256, u // 256)), ''))
        END AS utf16
    FROM raw_rows r
),
typed_rows AS MATERIALIZED (
    SELECT
        raw, raw.bronze_id, raw.run_id, raw.file_name, raw.source_row_num,
        times[1] AS incident_dttm,
        nullif(trim(raw.incident_county, ' '), '') AS incident_county,
        nullif(trim(raw.chief_complaint_dispatch, ' '), '') AS chief_complaint_dispatch,
        nullif(trim(raw.chief_complaint_anatomic_loc, ' '), '') AS chief_complaint_anatomic_loc,
        nullif(trim(raw.primary_symptom, ' '), '') AS primary_symptom,
        nullif(trim(raw.provider_impression_primary, ' '), '') AS provider_impression_primary,
        nullif(trim(raw.disposition_ed, ' '), '') AS disposition_ed,
        nullif(trim(raw.disposition_hospital, ' '), '') AS disposition_hospital,
        nullif(trim(raw.destination_type, ' '), '') AS destination_type,
        nullif(trim(raw.provider_type_structure, ' '), '') AS provider_type_structure,
        nullif(trim(raw.provider_type_service, ' '), '') AS provider_type_service,
        nullif(trim(raw.provider_type_service_level, ' '), '') AS provider_type_service_level,
        mins[1] AS provider_to_scene_mins,
        mins[2] AS provider_to_destination_mins,
        times[2] AS unit_notified_by_dispatch_dttm,
        times[3] AS unit_arrived_on_scene_dttm,
        times[4] AS unit_arrived_to_patient_dttm,
        times[5] AS unit_left_scene_dttm,
        times[6] AS patient_arrived_destination_dttm,
        flags[1] AS injury_flg,
        flags[2] AS naloxone_given_flg,
        flags[3] AS medication_given_other_flg,
        CASE
            WHEN times[1] IS NULL THEN 'INVALID_INCIDENT_DT'
            WHEN coalesce(trim(raw.incident_county, ' '), '') = '' THEN 'MISSING_COUNTY'
            WHEN flags[1] = 'X' THEN 'INVALID_INJURY_FLG'
            WHEN flags[2] = 'X' THEN 'INVALID_NALOXONE_FLG'
            WHEN flags[3] = 'X' THEN 'INVALID_MED_GIVEN_FLG'
        END AS error_type,
        upper(sha256(utf16)) AS record_hash
    FROM converted
)
