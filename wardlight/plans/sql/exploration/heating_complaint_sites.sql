-- The distinct coordinates of heating complaints, as written.
SELECT latitude, longitude, count(*) AS complaints
FROM service_requests
WHERE complaint_type = 'HEATING'
GROUP BY latitude, longitude
