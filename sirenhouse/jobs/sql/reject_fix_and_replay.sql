WITH original AS (WITH $typed_raw SELECT * FROM typed_rows),
repaired AS (
    WITH raw_rows AS (
        SELECT r.* REPLACE (
                   if(o.incident_dttm IS NULL, r.unit_notified_by_dispatch_dt, r.incident_dt) AS incident_dt,
                   if(o.injury_flg = 'X', NULL, r.injury_flg) AS injury_flg,
                   if(o.naloxone_given_flg = 'X', NULL, r.naloxone_given_flg) AS naloxone_given_flg,
                   if(o.medication_given_other_flg = 'X', NULL,
                       r.medication_given_other_flg) AS medication_given_other_flg),
               o.error_type AS old_error
        FROM ems_raw r JOIN original o USING (bronze_id)
        WHERE o.error_type IS NOT NULL
    ),
    $typed_rows
    SELECT * FROM typed_rows
)
SELECT
    bronze_id, raw.old_error, error_type AS new_error,
    CASE
        WHEN error_type IS NOT NULL THEN 'STILL_INVALID'
        WHEN record_hash IN (SELECT record_hash FROM ems_clean UNION SELECT record_hash FROM original
            WHERE error_type IS NULL)
          OR bronze_id > min(bronze_id) OVER (PARTITION BY record_hash) THEN 'DUPLICATE'
        ELSE 'LOADED'
    END AS outcome,
    if(error_type IS NULL, record_hash, NULL) AS record_hash,
    if(error_type IS NULL, incident_dttm, NULL) AS incident_dttm
FROM repaired
