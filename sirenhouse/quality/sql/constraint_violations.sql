SELECT 'FOREIGN_KEY' AS kind, key_column AS rule_name, orphan_rows AS violations FROM ($fact_foreign_key_check)
UNION ALL
SELECT 'UNIQUE', rule_name, surplus_rows FROM ($key_uniqueness_check)
UNION ALL
SELECT 'REQUIRED', table_name || '.' || column_name, violations FROM ($required_value_check)
