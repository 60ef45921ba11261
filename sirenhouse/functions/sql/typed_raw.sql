-- typed_rows over the whole raw table.
raw_rows AS (SELECT * FROM ems_raw),
$typed_rows
