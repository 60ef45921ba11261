WITH $star,
counts AS (
    SELECT county_name, year(incident_date)::INTEGER AS cal_year, primary_symptom, count(*) AS encounters
    FROM star WHERE incident_date IS NOT NULL AND primary_symptom NOT IN ('', 'UNKNOWN') GROUP BY ALL
)
SELECT county_name, cal_year,
       row_number() OVER (PARTITION BY county_name, cal_year ORDER BY encounters DESC,
           primary_symptom)::INTEGER AS symptom_rank,
       primary_symptom, encounters,
       encounters / sum(encounters) OVER (PARTITION BY county_name, cal_year) AS county_share,
       sum(encounters) OVER (PARTITION BY cal_year, primary_symptom) / sum(encounters) OVER (PARTITION BY cal_year)
           AS overall_share
FROM counts
QUALIFY symptom_rank <= 10
