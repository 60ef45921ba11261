WITH attempts AS (
    SELECT step_name, step_status, started_utc, ended_utc, rows_out FROM run_step_log
    UNION ALL
    SELECT 'BRONZE_LOAD', run_status, started_utc, ended_utc, rows_bronze FROM run_audit
),
timed AS (
    SELECT *, if(step_status = 'SUCCESS' AND ended_utc >= started_utc,
                 (epoch_us(ended_utc) - epoch_us(started_utc)) / 1e6, NULL) AS secs
    FROM attempts
)
SELECT date_trunc('month', started_utc)::DATE AS month_start, step_name, count(*) AS attempts,
       count(*) FILTER (step_status = 'FAILED') AS failed, count(*) - count(ended_utc) AS unfinished,
       coalesce(sum(rows_out) FILTER (step_status = 'SUCCESS'), 0)::BIGINT AS rows_out,
       quantile_disc(secs, 0.5) AS median_secs, quantile_disc(secs, 0.95) AS p95_secs, max(secs) AS max_secs
FROM timed
GROUP BY 1, 2
