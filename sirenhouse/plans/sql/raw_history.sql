-- raw_history: all raw rows, and the archived ones whose id the raw table no longer has.
raw_history AS (
    FROM ems_raw
    UNION ALL
    FROM ems_raw_archive WHERE bronze_id NOT IN (SELECT bronze_id FROM ems_raw)
)
