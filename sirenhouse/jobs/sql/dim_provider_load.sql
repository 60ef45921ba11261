WITH $new_members
SELECT provider_key AS prior_key, * EXCLUDE (provider_key) FROM dim_provider
UNION ALL
SELECT NULL, value_1, value_2, value_3, DATE '1900-01-01', DATE '9999-12-31', true, unknown_flag
FROM new_members WHERE dim_name = 'provider'
