WITH $star,
weeks AS (
    SELECT county_name, date_trunc('week', incident_date)::DATE AS week_start, count(*) AS cases
    FROM (SELECT * FROM star WHERE naloxone_given_flg = 'Y' AND incident_date IS NOT NULL
          QUALIFY encounter_key = min(encounter_key) OVER (PARTITION BY record_hash))
    GROUP BY 1, 2
),
compared AS (
    SELECT *,
           (SELECT coalesce(sum(cases), 0) / 8 FROM weeks e
            WHERE e.county_name = w.county_name AND w.week_start - e.week_start BETWEEN 7 AND 56) AS baseline
    FROM weeks w
),
judged AS (SELECT *, cases >= 3 AND cases >= 2 * baseline AS is_surge FROM compared),
islands AS (
    SELECT *, week_start - 7 * row_number() OVER (PARTITION BY county_name, is_surge
        ORDER BY week_start)::INTEGER AS island
    FROM judged
)
SELECT * EXCLUDE (island),
       if(is_surge, row_number() OVER (PARTITION BY county_name, is_surge, island ORDER BY week_start), 0)::INTEGER
           AS surge_streak
FROM islands
