WITH $silver_increment,
batched AS (
    SELECT (row_number() OVER (ORDER BY bronze_id) - 1) // 50000 + 1 AS batch_no, bronze_id, error_type,
           bronze_id IN (SELECT bronze_id FROM new_clean) AS is_added
    FROM typed_rows
)
SELECT batch_no, min(bronze_id) AS first_bronze_id, max(bronze_id) AS bookmark_after, count(*) AS rows_in,
       count(error_type) AS rows_invalid, count(*) FILTER (is_added) AS rows_added,
       rows_in - rows_invalid - rows_added AS rows_duplicate
FROM batched
GROUP BY batch_no
