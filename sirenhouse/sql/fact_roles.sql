-- fact_roles: the seven member keys of every fact, one per row.
fact_roles AS (
    SELECT encounter_key, run_id, record_hash, replace(key_column, '_key', '') AS role_name,
           if(key_column LIKE 'disposition%', 'disposition', role_name) AS dim_name, member_key
    FROM (UNPIVOT fact_encounter
          ON county_key, complaint_key, symptom_key, provider_key, disposition_ed_key, disposition_hospital_key,
             destination_type_key
          INTO NAME key_column VALUE member_key)
)
