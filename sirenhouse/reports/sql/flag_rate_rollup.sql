WITH $star,
dated AS (
    SELECT *, year(incident_date)::INTEGER AS cal_year, month(incident_date)::INTEGER AS cal_month
    FROM star WHERE incident_date IS NOT NULL
)
SELECT
    CASE grouping(cal_year, cal_month, county_name) WHEN 0 THEN 'COUNTY' WHEN 1 THEN 'MONTH' WHEN 3 THEN 'YEAR'
        ELSE 'ALL' END
        AS grain,
    cal_year, cal_month, county_name, count(*) AS encounters,
    count(*) FILTER (injury_flg = 'Y') AS injury_yes,
    injury_yes / nullif(count(*) FILTER (injury_flg IN ('Y', 'N')), 0) AS injury_rate,
    count(*) FILTER (naloxone_given_flg = 'Y') AS naloxone_yes,
    naloxone_yes / nullif(count(*) FILTER (naloxone_given_flg IN ('Y', 'N')), 0) AS naloxone_rate,
    count(*) FILTER (medication_given_other_flg = 'Y') AS medication_yes,
    medication_yes / nullif(count(*) FILTER (medication_given_other_flg IN ('Y', 'N')), 0) AS medication_rate
FROM dated
GROUP BY ROLLUP (cal_year, cal_month, county_name)
