-- The requests numbered from 0 in the export's order.
SELECT row_number() OVER (ORDER BY unique_key) - 1 AS id, unique_key, created_date, complaint_type
FROM service_requests
