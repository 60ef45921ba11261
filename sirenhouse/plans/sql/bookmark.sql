bookmark AS (
    SELECT coalesce(max(last_bronze_id), 0) AS last_id FROM load_marks WHERE job_name = 'ems_silver_gold'
)
