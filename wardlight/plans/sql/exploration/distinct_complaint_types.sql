-- The complaint types and the filters that select each.
SELECT complaint_type, count(*) AS requests,
    coalesce(complaint_type = 'HEATING', false) AS is_heating,
    coalesce(complaint_type LIKE '%HEAT%', false) AS has_heat_capitals,
    coalesce(lower(complaint_type) LIKE '%heat%', false) AS has_heat,
    coalesce(lower(complaint_type) LIKE '%noise%', false) AS has_noise
FROM service_requests
GROUP BY complaint_type
