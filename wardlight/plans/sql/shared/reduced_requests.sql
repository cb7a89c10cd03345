-- The seven columns of the reduced extract.
-- uses: repaired_requests
SELECT unique_key, created_date, complaint_type, incident_zip, borough, latitude, longitude
FROM repaired_requests
