WITH $file_outcomes,
-- How far silver had come after each call, and at the latest gold call. The raw rows are numbered from 1.
calls(call_no, through_silver, through_gold) AS (
    VALUES (1, 1000, NULL), (2, 1000, 1000), (3, 1e18, 1000), (4, 1e18, 1e18)
)
SELECT
    call_no, file_name,
    CASE WHEN f.run_status = 'FAILED' THEN 'FAILED' WHEN coalesce(max(bronze_id), 0) <= through_gold THEN 'SUCCESS'
         ELSE 'RUNNING' END AS run_status,
    count(*) FILTER (bronze_id > through_silver) AS rows_waiting,
    count(error_type) FILTER (bronze_id <= through_silver) AS rows_rejected,
    count(*) FILTER (is_clean AND bronze_id <= through_silver) AS rows_clean,
    count(*) FILTER (is_clean AND bronze_id <= through_gold) AS rows_fact
FROM calls, file_outcomes f LEFT JOIN judged USING (file_name)
GROUP BY call_no, through_gold, file_name, f.run_status
