WITH $typed_raw
SELECT bronze_id, record_hash, min(bronze_id) OVER record AS first_bronze_id, count(*) OVER record AS copies
FROM typed_rows
WINDOW record AS (PARTITION BY record_hash)
