WITH $silver_increment
SELECT run_id, count(*) AS rows_in,
       count(*) FILTER (bronze_id IN (SELECT bronze_id FROM new_clean)) AS clean_added,
       count(*) FILTER (bronze_id IN (SELECT bronze_id FROM new_rejects)) AS reject_added,
       (SELECT max(bronze_id) FROM raw_rows) AS bookmark
FROM raw_rows
GROUP BY run_id
