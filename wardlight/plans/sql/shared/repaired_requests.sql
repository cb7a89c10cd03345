-- The requests with the borough of their city.
-- uses: load_gazetteer
SELECT request.* REPLACE (coalesce(known.borough, 'None') AS borough),
    request.borough AS orig_borough
FROM service_requests AS request
LEFT JOIN load_gazetteer AS known ON known.preferred AND known.place = upper(request.city)
