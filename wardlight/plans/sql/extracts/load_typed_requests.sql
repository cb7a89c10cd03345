-- The requests with real times and numbers.
-- uses: parsed_requests
SELECT unique_key, created_at, closed_at, complaint_type, incident_zip,
    y AS latitude, x AS longitude,
    (created_date IS NOT NULL AND created_at IS NULL)::INT
        + (closed_date IS NOT NULL AND closed_at IS NULL)::INT
        + (request.latitude IS NOT NULL AND y IS NULL)::INT
        + (request.longitude IS NOT NULL AND x IS NULL)::INT AS failed_fields
FROM parsed_requests AS request
