-- The new facts of an exact load, with each role respelled as the member that stands for it.
WITH exact AS ($gold_load),
$new_members,
spellings AS (
    -- Stored members come first, by key; then an UNKNOWN that is added; then the lowest new spelling.
    SELECT dim_name, list_transform(spelling, lambda v: coalesce(lower(rtrim(v, ' ')), '')) AS folded,
           first(spelling ORDER BY age, member_key, list_transform(spelling, lambda v: coalesce(v, ''))) AS chosen
    FROM (
        SELECT dim_name, [value_1, value_2, value_3] AS spelling, 0 AS age, member_key FROM members WHERE is_current
        UNION ALL
        SELECT dim_name, [value_1, value_2, value_3], 2 - unknown_flag, 0 FROM new_members)
    GROUP BY ALL
),
roles AS (
    SELECT record_hash, unnest([
        ['county', 'county', incident_county, NULL, NULL],
        ['complaint', 'complaint', chief_complaint_dispatch, chief_complaint_anatomic_loc, NULL],
        ['symptom', 'symptom', primary_symptom, provider_impression_primary, NULL],
        ['provider', 'provider', provider_type_structure, provider_type_service, provider_type_service_level],
        ['ed', 'disposition', disposition_ed, NULL, NULL],
        ['hospital', 'disposition', disposition_hospital, NULL, NULL],
        ['destination', 'destination_type', destination_type, NULL, NULL]]) AS role
    FROM exact
),
respelled AS (
    SELECT record_hash, map_from_entries(list((role[1], list_transform(chosen, lambda v: nullif(v, ''))))) AS m
    FROM roles
    JOIN spellings
        ON dim_name = role[2] AND folded = list_transform(role[3:], lambda v: coalesce(lower(rtrim(v, ' ')), ''))
    GROUP BY record_hash
)
SELECT exact.* REPLACE (
    m['county'][1] AS incident_county,
    m['complaint'][1] AS chief_complaint_dispatch, m['complaint'][2] AS chief_complaint_anatomic_loc,
    m['symptom'][1] AS primary_symptom, m['symptom'][2] AS provider_impression_primary,
    m['ed'][1] AS disposition_ed, m['hospital'][1] AS disposition_hospital, m['destination'][1] AS destination_type,
    m['provider'][1] AS provider_type_structure, m['provider'][2] AS provider_type_service,
    m['provider'][3] AS provider_type_service_level)
FROM exact JOIN respelled USING (record_hash)
