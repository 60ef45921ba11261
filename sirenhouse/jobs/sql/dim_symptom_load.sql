WITH $new_members
SELECT symptom_key AS prior_key, primary_symptom, provider_impression_primary, unknown_flag FROM dim_symptom
UNION ALL
SELECT NULL, value_1, value_2, unknown_flag FROM new_members WHERE dim_name = 'symptom'
