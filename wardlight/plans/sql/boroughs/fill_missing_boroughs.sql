-- Each request's stated borough, or else that of its city.
-- uses: repair_boroughs, borough_codes
SELECT unique_key, orig_borough, coalesce(stated.borough, request.borough) AS borough,
    CASE
        WHEN stated.borough IS NOT NULL THEN 'stated'
        WHEN request.borough <> 'None' THEN 'city'
        ELSE 'unresolved'
    END AS borough_source
FROM repair_boroughs AS request
LEFT JOIN borough_codes AS stated ON stated.borough = upper(orig_borough)
