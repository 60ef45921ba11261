WITH $members,
keys AS (
    SELECT 'raw_id' AS rule_name, [bronze_id::VARCHAR] AS k FROM ems_raw
    UNION ALL SELECT 'raw_lineage', [run_id, source_row_num::VARCHAR] FROM ems_raw
    UNION ALL SELECT 'clean_id', [silver_id::VARCHAR] FROM ems_clean
    UNION ALL SELECT 'clean_hash', [record_hash] FROM ems_clean
    UNION ALL SELECT 'fact_id', [encounter_key::VARCHAR] FROM fact_encounter
    UNION ALL SELECT 'fact_hash', [record_hash] FROM fact_encounter
    UNION ALL SELECT dim_name, [concat(value_1), concat(value_2), concat(value_3), is_current::VARCHAR] FROM members
),
holders AS (SELECT rule_name, count(*) AS n FROM keys GROUP BY rule_name, k)
SELECT rule_name, coalesce(sum(n), 0)::BIGINT AS checked_rows, count(*) FILTER (n > 1) AS repeated_keys,
       checked_rows - count(n) AS surplus_rows
FROM unnest(['raw_id', 'raw_lineage', 'clean_id', 'clean_hash', 'fact_id', 'fact_hash', 'county', 'disposition',
             'destination_type', 'complaint', 'symptom', 'provider']) rules(rule_name)
LEFT JOIN holders USING (rule_name)
GROUP BY rule_name
