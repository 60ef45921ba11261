-- raw_rows is the increment; new_clean and new_rejects are what loading it adds.
$bookmark,
raw_rows AS (SELECT * FROM ems_raw WHERE bronze_id > (SELECT last_id FROM bookmark)),
$typed_rows,
$silver_additions
