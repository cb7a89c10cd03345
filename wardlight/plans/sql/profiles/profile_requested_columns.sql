-- The profile of the four known columns of the example request.
-- uses: profile_all_columns
SELECT * FROM profile_all_columns
WHERE column_name IN ('incident_zip', 'latitude', 'created_date', 'school_region')
