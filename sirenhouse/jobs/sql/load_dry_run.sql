WITH $load_sizes,
clean_rows AS (FROM ems_clean UNION ALL BY NAME FROM new_clean),
$clean_values,
$members,
missing AS (
    SELECT dim_name, value_1, value_2, value_3 FROM clean_values
    EXCEPT SELECT dim_name, nullif(value_1, ''), nullif(value_2, ''), nullif(value_3, '') FROM members WHERE is_current
)
SELECT 'clean' AS target, more_clean AS rows_to_add FROM load_sizes
UNION ALL SELECT 'reject', more_rejects FROM load_sizes
UNION ALL SELECT 'fact', facts_from_old + facts_from_new FROM load_sizes
UNION ALL
SELECT name, (SELECT count(*) FROM missing WHERE dim_name = name)
FROM unnest(['county', 'complaint', 'symptom', 'provider', 'disposition', 'destination_type']) dimensions(name)
