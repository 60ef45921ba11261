WITH $clean_value_lists,
versions AS (
    SELECT silver_id, min(silver_id) OVER encounter AS encounter_id, row_number() OVER encounter::INTEGER AS version_no,
           load_utc AS valid_from, lead(load_utc) OVER encounter AS valid_to,
           lead(silver_id) OVER encounter IS NULL AS is_latest, typed, lag(typed) OVER encounter AS earlier
    FROM (SELECT * FROM clean_value_lists QUALIFY silver_id = min(silver_id) OVER (PARTITION BY record_hash))
    WINDOW encounter AS (
        PARTITION BY coalesce(incident_dttm || '|' || unit_notified_by_dispatch_dttm || '|' || incident_county,
                              silver_id::VARCHAR)
        ORDER BY silver_id)
)
SELECT * EXCLUDE (typed, earlier),
       if(version_no = 1, NULL, len(list_filter(range(1, 23), lambda i: typed[i] IS DISTINCT FROM earlier[i])))::INTEGER
           AS changed_fields
FROM versions
