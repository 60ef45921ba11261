WITH clean_rows AS (SELECT * FROM ems_clean),
$published_rows
SELECT * EXCLUDE (silver_id) FROM published_rows
