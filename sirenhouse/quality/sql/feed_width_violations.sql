WITH $landed_rows
SELECT * FROM overwide_values
