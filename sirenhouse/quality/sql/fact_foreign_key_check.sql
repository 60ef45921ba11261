WITH $members,
$fact_roles,
date_keys AS (UNPIVOT (SELECT encounter_key, COLUMNS('date_key') FROM fact_encounter) ON COLUMNS('date_key')
              INTO NAME key_column VALUE k),
checked AS (
    SELECT role_name || '_key' AS key_column, encounter_key, member_key AS k,
           (dim_name, member_key) NOT IN (SELECT (dim_name, member_key) FROM members) AS is_orphan
    FROM fact_roles
    UNION ALL
    SELECT key_column, encounter_key, k,
           k NOT BETWEEN 10000 AND 99999999
               OR TRY_CAST(printf('%04d-%02d-%02d', k // 10000, k // 100 % 100, k % 100) AS DATE) IS NULL
    FROM date_keys
)
SELECT key_column, count(k) AS checked_rows, count(*) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT k) FILTER (is_orphan) AS orphan_keys, min(encounter_key) FILTER (is_orphan) AS first_encounter_key
FROM (SELECT column_name AS key_column FROM (DESCRIBE fact_encounter)
      WHERE column_name LIKE '%key' AND column_name <> 'encounter_key')
LEFT JOIN checked USING (key_column)
GROUP BY key_column
