WITH $star,
days AS (
    SELECT county_name, incident_date, count(*) AS encounters, count(*) FILTER (injury_flg = 'Y') AS injury_yes,
           count(*) FILTER (naloxone_given_flg = 'Y') AS naloxone_yes
    FROM star WHERE incident_date IS NOT NULL GROUP BY ALL
)
SELECT d.*,
       sum(e.encounters) FILTER (d.incident_date - e.incident_date < 7)::BIGINT AS encounters_7d,
       sum(e.encounters) FILTER (d.incident_date - e.incident_date < 28)::BIGINT AS encounters_28d,
       sum(e.naloxone_yes) FILTER (d.incident_date - e.incident_date < 28)::BIGINT AS naloxone_28d,
       coalesce(sum(e.encounters) FILTER (d.incident_date - e.incident_date = 364), 0)::BIGINT AS encounters_year_ago,
       sum(e.encounters) FILTER (year(d.incident_date) = year(e.incident_date))::BIGINT AS encounters_ytd
FROM days d JOIN days e ON e.county_name = d.county_name AND e.incident_date <= d.incident_date
GROUP BY ALL
