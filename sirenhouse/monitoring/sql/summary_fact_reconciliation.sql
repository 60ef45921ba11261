WITH $star,
both_sides AS (
    SELECT run_id, incident_dttm::DATE AS incident_date, coalesce(incident_county, 'UNKNOWN') AS county_name,
           injury_flg, naloxone_given_flg, false AS is_fact
    FROM ems_clean
    UNION ALL
    SELECT run_id, incident_date, county_name, injury_flg, naloxone_given_flg, true FROM star
)
SELECT
    run_id, incident_date, county_name,
    count(*) FILTER (NOT is_fact) AS summary_total,
    count(*) FILTER (is_fact) AS fact_total,
    count(*) FILTER (NOT is_fact AND injury_flg = 'Y') AS summary_injury,
    count(*) FILTER (is_fact AND injury_flg = 'Y') AS fact_injury,
    count(*) FILTER (NOT is_fact AND naloxone_given_flg = 'Y') AS summary_naloxone,
    count(*) FILTER (is_fact AND naloxone_given_flg = 'Y') AS fact_naloxone,
    (summary_total, summary_injury, summary_naloxone) = (fact_total, fact_injury, fact_naloxone) AS agrees
FROM both_sides
WHERE incident_date IS NOT NULL AND run_id IN (SELECT run_id FROM ems_clean INTERSECT SELECT run_id FROM fact_encounter)
GROUP BY run_id, incident_date, county_name
