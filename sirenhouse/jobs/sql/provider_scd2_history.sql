WITH $agency_months,
changes AS (
    SELECT *, lag(level) OVER agency IS NULL AS is_first FROM agency_months
    WINDOW agency AS (PARTITION BY incident_county, provider_type_structure, provider_type_service ORDER BY month)
    QUALIFY level IS DISTINCT FROM lag(level) OVER agency
)
SELECT incident_county, provider_type_structure, provider_type_service,
       if(is_first, DATE '1900-01-01', month) AS effective_start,
       coalesce(lead(month) OVER agency - 1, DATE '9999-12-31') AS effective_end,
       level AS provider_type_service_level, lead(month) OVER agency IS NULL AS is_current
FROM changes
WINDOW agency AS (PARTITION BY incident_county, provider_type_structure, provider_type_service ORDER BY month)
