WITH attributes AS (
    SELECT silver_id, run_id, COLUMNS('county|complaint|primary|disposition|destination_type|provider_type')
    FROM ems_clean
),
cells AS (UNPIVOT attributes ON COLUMNS(* EXCLUDE (silver_id, run_id)) INTO NAME field_name VALUE v),
widths AS (
    SELECT column_name AS field_name, if(column_name = 'incident_county', 100, 255) AS max_length
    FROM (DESCRIBE SELECT * EXCLUDE (silver_id, run_id) FROM attributes)
)
SELECT field_name, max_length, max(length(v))::INTEGER AS longest,
       count(*) FILTER (length(v) > max_length) AS rows_over,
       count(DISTINCT v) FILTER (length(v) > max_length) AS values_over,
       count(DISTINCT run_id) FILTER (length(v) > max_length) AS runs_over,
       min(silver_id) FILTER (length(v) > max_length) AS first_silver_id
FROM widths LEFT JOIN cells USING (field_name)
GROUP BY field_name, max_length
