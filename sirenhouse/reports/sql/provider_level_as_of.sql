WITH $agency_months
SELECT silver_id, provider_type_service_level AS level_reported,
       coalesce(arg_max(level, month) FILTER (month <= incident_dttm), arg_min(level, month)) AS level_in_force,
       arg_max(level, month) AS level_current
FROM ems_clean c
LEFT JOIN agency_months m
    ON c.incident_dttm IS NOT NULL AND m.incident_county = c.incident_county
   AND m.provider_type_structure = c.provider_type_structure AND m.provider_type_service = c.provider_type_service
GROUP BY 1, 2
