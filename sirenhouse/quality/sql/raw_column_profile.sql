WITH fields AS (SELECT * EXCLUDE (bronze_id, run_id, file_name, load_utc, source_row_num) FROM ems_raw),
cells AS (
    SELECT field_name, text, nullif(trim(text, ' '), '') AS filled
    FROM fields UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(*)))
),
dominant AS (
    SELECT field_name, filled AS top_value, count(*) AS top_rows FROM cells WHERE filled IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, filled) = 1
)
SELECT f.field_name, count(c.field_name) - count(text) AS null_rows, count(text) - count(filled) AS blank_rows,
       count(filled) AS filled_rows, count(*) FILTER (filled <> text) AS padded_rows,
       count(DISTINCT filled) AS distinct_values, max(length(text))::INTEGER AS longest,
       any_value(top_value) AS top_value, coalesce(any_value(top_rows), 0) AS top_rows
FROM (SELECT column_name AS field_name FROM (DESCRIBE FROM fields)) f
LEFT JOIN cells c ON c.field_name = f.field_name
LEFT JOIN dominant d ON d.field_name = f.field_name
GROUP BY f.field_name
