-- Complaints per resident for each type and ZIP, ranked within the type.
WITH rates AS (
    SELECT complaint_type, incident_zip AS zip_code, count(*) AS complaints, total AS population,
        count(*) / nullif(total, 0) AS complaints_per_person
    FROM service_requests JOIN census_age ON incident_zip = zip_loc_code
    WHERE complaint_type IS NOT NULL
    GROUP BY complaint_type, incident_zip, total
)
SELECT *,
    CASE WHEN complaints_per_person IS NOT NULL THEN rank() OVER (
        PARTITION BY complaint_type ORDER BY complaints_per_person DESC NULLS LAST
    ) END AS rate_rank
FROM rates
