-- The requests with every column as text and empty text as null.
SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM service_requests
