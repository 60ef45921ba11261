WITH readers AS (
    SELECT job_name, last_bronze_id FROM load_marks
    UNION ALL
    SELECT 'ems_silver_gold', 0 WHERE 'ems_silver_gold' NOT IN (SELECT job_name FROM load_marks)
)
SELECT job_name, last_bronze_id, count(bronze_id) AS rows_waiting, count(DISTINCT run_id) AS runs_waiting,
       min(bronze_id) AS next_bronze_id, min(load_utc) AS oldest_load_utc,
       (SELECT coalesce(max(bronze_id), 0) FROM ems_raw) AS high_mark
FROM readers LEFT JOIN ems_raw ON bronze_id > last_bronze_id
GROUP BY job_name, last_bronze_id
