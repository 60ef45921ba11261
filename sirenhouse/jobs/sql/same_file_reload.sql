WITH $file_outcomes
SELECT 1 AS load_no, file_name, rows_bronze AS raw_added, rows_rejected AS reject_added, rows_clean AS clean_added,
       rows_fact AS fact_added
FROM file_outcomes
UNION ALL
SELECT 2, file_name, rows_bronze, rows_rejected, 0, 0 FROM file_outcomes
