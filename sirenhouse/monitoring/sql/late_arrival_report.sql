WITH lags AS (SELECT *, load_utc::DATE - incident_dttm::DATE AS lag_days FROM ems_clean WHERE incident_dttm IS NOT NULL)
SELECT
    date_trunc('month', load_utc)::DATE AS load_month,
    CASE WHEN lag_days < 0 THEN 'FUTURE' WHEN lag_days < 2 THEN 'PROMPT' WHEN lag_days < 8 THEN 'WEEK'
         WHEN lag_days < 31 THEN 'MONTH' WHEN lag_days < 366 THEN 'YEAR' ELSE 'OLDER' END AS lag_band,
    count(*) AS encounters,
    count(*) / sum(count(*)) OVER (PARTITION BY load_month) AS month_share,
    count(DISTINCT (incident_dttm::DATE, incident_county)) AS summary_cells,
    max(lag_days)::INTEGER AS max_lag_days
FROM lags
GROUP BY 1, 2
