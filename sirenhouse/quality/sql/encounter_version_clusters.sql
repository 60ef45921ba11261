WITH RECURSIVE shared_values AS (
    SELECT silver_id, unnest([
        'call ' || incident_dttm || '|' || unit_notified_by_dispatch_dttm || '|' || incident_county,
        'scene ' || unit_arrived_on_scene_dttm || '|' || unit_arrived_to_patient_dttm || '|' || unit_left_scene_dttm,
        'hash ' || record_hash]) AS shared
    FROM ems_clean
),
links AS (SELECT a.silver_id AS one, b.silver_id AS other FROM shared_values a JOIN shared_values b USING (shared)),
reached(silver_id, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT r.silver_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT silver_id, min(other) AS cluster_id, count(*) AS cluster_rows, silver_id = max(other) AS is_latest
FROM reached
GROUP BY silver_id
