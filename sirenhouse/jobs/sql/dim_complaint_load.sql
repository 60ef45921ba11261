WITH $new_members
SELECT complaint_key AS prior_key, chief_complaint_dispatch, chief_complaint_anatomic_loc, unknown_flag
FROM dim_complaint
UNION ALL
SELECT NULL, value_1, value_2, unknown_flag FROM new_members WHERE dim_name = 'complaint'
