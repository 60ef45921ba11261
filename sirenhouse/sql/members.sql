-- members: all six dimensions in one list.
members AS (
    SELECT dim_name, member_key, member_name AS value_1, NULL::VARCHAR AS value_2, NULL::VARCHAR AS value_3,
           unknown_flag, true AS is_current, NULL::DATE AS effective_start, NULL::DATE AS effective_end
    FROM dim_lookup WHERE dim_name IN ('county', 'disposition', 'destination_type')
    UNION ALL
    SELECT 'complaint', complaint_key, chief_complaint_dispatch, chief_complaint_anatomic_loc, NULL, unknown_flag,
           true, NULL, NULL
    FROM dim_complaint
    UNION ALL
    SELECT 'symptom', symptom_key, primary_symptom, provider_impression_primary, NULL, unknown_flag, true, NULL, NULL
    FROM dim_symptom
    UNION ALL
    SELECT 'provider', provider_key, provider_type_structure, provider_type_service, provider_type_service_level,
           unknown_flag, is_current, effective_start, effective_end
    FROM dim_provider
)
