WITH $star,
days AS (SELECT unnest(dates) AS full_date, unnest(range(1, 7)) AS role, list_max(dates[2:]) > dates[1] AS runs_on
    FROM fact_dates)
SELECT full_date, dayname(full_date) AS day_name, isodow(full_date) >= 6 AS is_weekend,
       count(*) FILTER (role = 1) AS incidents, count(*) FILTER (role = 2) AS notified,
       count(*) FILTER (role = 3) AS arrived_scene, count(*) FILTER (role = 4) AS arrived_patient,
       count(*) FILTER (role = 5) AS left_scene, count(*) FILTER (role = 6) AS arrived_destination,
       count(*) FILTER (role = 1 AND runs_on) AS carried_over
FROM days
WHERE full_date IS NOT NULL
GROUP BY full_date
