WITH clean_rows AS (SELECT * FROM ems_clean QUALIFY silver_id = min(silver_id) OVER (PARTITION BY record_hash)),
$clean_values,
$members,
$fact_roles
SELECT encounter_key, role_name, r.member_key AS old_key, v.value_1, v.value_2, v.value_3
FROM fact_roles r
JOIN clean_values v USING (record_hash, role_name)
LEFT JOIN members m ON m.dim_name = r.dim_name AND m.member_key = r.member_key
WHERE coalesce(m.unknown_flag, 1) = 1
  AND concat_ws('|', v.value_1, v.value_2, v.value_3) <> CASE r.dim_name
      WHEN 'provider' THEN 'UNKNOWN|UNKNOWN|UNKNOWN'
      WHEN 'complaint' THEN 'UNKNOWN|UNKNOWN'
      WHEN 'symptom' THEN 'UNKNOWN|UNKNOWN'
      ELSE 'UNKNOWN' END
