WITH $new_members
SELECT dim_name, member_key AS prior_key, member_name, unknown_flag FROM dim_lookup
UNION ALL
SELECT dim_name, NULL, value_1, unknown_flag FROM new_members
WHERE dim_name IN ('county', 'disposition', 'destination_type')
