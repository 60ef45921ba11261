WITH $clean_value_lists
SELECT silver_id, min(silver_id) OVER alike AS first_silver_id, count(*) OVER alike AS group_rows,
       count(DISTINCT record_hash) OVER alike AS group_hashes, silver_id > first_silver_id AS is_surplus
FROM clean_value_lists
WINDOW alike AS (PARTITION BY list_transform(typed, lambda v: upper(v)))
QUALIFY group_hashes > 1
