WITH rejected AS (
    SELECT lower(run_id) AS run_id, file_name, error_type, count(*) AS rejects FROM ems_reject GROUP BY 1, 2, 3
),
totalled AS (
    SELECT *, sum(rejects) OVER (PARTITION BY run_id)::BIGINT AS run_rejects,
           (SELECT max(rows_bronze) FROM run_audit a WHERE lower(a.run_id) = r.run_id) AS rows_bronze
    FROM rejected r
)
SELECT *, if(rows_bronze > 0, rejects / rows_bronze, NULL) AS reject_rate,
       if(rows_bronze > 0, run_rejects / rows_bronze, NULL) AS run_reject_rate
FROM totalled
