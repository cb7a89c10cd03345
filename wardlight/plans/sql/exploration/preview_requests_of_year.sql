-- The first five requests created in 2009.
-- uses: text_readings
SELECT (row_number() OVER (ORDER BY unique_key))::INT AS row_no, *
FROM service_requests
WHERE created_date IN (SELECT value FROM text_readings WHERE year(moment) = 2009)
QUALIFY row_no <= 5
