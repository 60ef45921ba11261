WITH busy AS (
    SELECT silver_id, incident_county, unit_notified_by_dispatch_dttm AS starts,
           coalesce(patient_arrived_destination_dttm, unit_left_scene_dttm) AS ends
    FROM (SELECT * FROM ems_clean QUALIFY silver_id = min(silver_id) OVER (PARTITION BY record_hash))
    WHERE ends > starts AND ends <= starts + INTERVAL 24 HOUR
),
covered AS (
    SELECT a.incident_county, a.starts, count(*) AS units
    FROM busy a JOIN busy b ON b.incident_county = a.incident_county AND b.starts <= a.starts AND a.starts < b.ends
    GROUP BY a.silver_id, a.incident_county, a.starts
)
SELECT incident_county, starts::DATE AS busy_date, count(*) AS calls, max(units) AS peak_busy,
       first(starts ORDER BY units DESC, starts) AS peak_at
FROM covered
GROUP BY 1, 2
