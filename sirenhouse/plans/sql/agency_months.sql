-- agency_months: the level that each agency reported most often in each month.
agency_months AS (
    SELECT incident_county, provider_type_structure, provider_type_service,
           date_trunc('month', incident_dttm)::DATE AS month, provider_type_service_level AS level
    FROM ems_clean
    WHERE incident_dttm >= '1900-01-01'
      AND incident_county || provider_type_structure || provider_type_service || provider_type_service_level IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (
        PARTITION BY incident_county, provider_type_structure, provider_type_service, month
        ORDER BY count(*) DESC, level) = 1
)
