WITH $landed_rows
SELECT * FROM loaded_rows
