WITH $typed_raw,
bad_values AS (
    SELECT error_type,
           coalesce(trim(CASE error_type
               WHEN 'INVALID_INCIDENT_DT' THEN raw.incident_dt
               WHEN 'MISSING_COUNTY' THEN raw.incident_county
               WHEN 'INVALID_INJURY_FLG' THEN raw.injury_flg
               WHEN 'INVALID_NALOXONE_FLG' THEN raw.naloxone_given_flg
               ELSE raw.medication_given_other_flg END, ' '), '') AS bad_value,
           count(*) AS rejects, count(DISTINCT run_id) AS runs,
           min(raw.load_utc) AS first_load_utc, max(raw.load_utc) AS last_load_utc
    FROM typed_rows
    WHERE error_type IS NOT NULL
    GROUP BY 1, 2
)
SELECT error_type, row_number() OVER (PARTITION BY error_type ORDER BY rejects DESC, bad_value)::INTEGER AS value_rank,
       * EXCLUDE (error_type), rejects / sum(rejects) OVER (PARTITION BY error_type) AS error_share
FROM bad_values
QUALIFY value_rank <= 20
