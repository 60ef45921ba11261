WITH clean_rows AS (SELECT *, silver_id = min(silver_id) OVER (PARTITION BY record_hash) AS is_first FROM ems_clean),
$clean_values,
$members,
kept AS (
    SELECT dim_name, nullif(value_1, '') AS value_1, nullif(value_2, '') AS value_2, nullif(value_3, '') AS value_3
    FROM members WHERE unknown_flag = 1 AND is_current
    UNION
    SELECT dim_name, 'UNKNOWN', if(dim_name IN ('complaint', 'symptom', 'provider'), 'UNKNOWN', NULL),
           if(dim_name = 'provider', 'UNKNOWN', NULL)
    FROM clean_values WHERE dim_name NOT IN (SELECT dim_name FROM members WHERE unknown_flag = 1)
)
SELECT dim_name, value_1, value_2, value_3, count(*) FILTER (is_first) AS fact_refs
FROM clean_values v JOIN clean_rows USING (silver_id)
WHERE NOT EXISTS (
    SELECT 1 FROM kept k
    WHERE k.dim_name = v.dim_name AND k.value_1 IS NOT DISTINCT FROM v.value_1
      AND k.value_2 IS NOT DISTINCT FROM v.value_2 AND k.value_3 IS NOT DISTINCT FROM v.value_3)
GROUP BY ALL
