WITH days AS (
    SELECT DISTINCT unnest([incident_dttm, unit_notified_by_dispatch_dttm, unit_arrived_on_scene_dttm,
                            unit_arrived_to_patient_dttm, unit_left_scene_dttm, patient_arrived_destination_dttm]
                           ::DATE[]) AS day
    FROM ems_clean
)
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS full_date, year(day)::INTEGER AS cal_year,
       quarter(day)::INTEGER AS cal_quarter, month(day)::INTEGER AS cal_month, dayofmonth(day)::INTEGER AS cal_day,
       (dayofweek(day) + 1)::INTEGER AS day_of_week, dayname(day) AS day_name, monthname(day) AS month_name,
       isodow(day) >= 6 AS is_weekend
FROM days
WHERE day IS NOT NULL
