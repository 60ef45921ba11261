-- clean_values: what each role of each row of clean_rows offers its dimension, null for empty.
clean_values AS (
    SELECT silver_id, record_hash, role[1] AS role_name, role[2] AS dim_name,
           nullif(role[3], '') AS value_1, nullif(role[4], '') AS value_2, nullif(role[5], '') AS value_3
    FROM (
        SELECT silver_id, record_hash, unnest([
            ['county', 'county', incident_county],
            ['complaint', 'complaint', chief_complaint_dispatch, chief_complaint_anatomic_loc],
            ['symptom', 'symptom', primary_symptom, provider_impression_primary],
            ['provider', 'provider', provider_type_structure, provider_type_service, provider_type_service_level],
            ['disposition_ed', 'disposition', disposition_ed],
            ['disposition_hospital', 'disposition', disposition_hospital],
            ['destination_type', 'destination_type', destination_type]]) AS role
        FROM clean_rows)
    WHERE coalesce(value_1, value_2, value_3) IS NOT NULL
)
