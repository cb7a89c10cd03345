-- Each request's ZIP in five-digit form, if the state lists it.
-- uses: load_zip_domain
WITH readings AS (
    SELECT unique_key, incident_zip,
        try_cast(regexp_extract(incident_zip, '^[[:space:]]*(\d{1,5})[[:space:]]*(-|$)', 1) AS INT)
            AS number
    FROM service_requests
)
SELECT unique_key, incident_zip, printf('%05d', listed.zip_code) AS zip_code,
    CASE
        WHEN coalesce(incident_zip, '') IN ('', 'N/A', 'Unspecified') THEN 'missing'
        WHEN number IS NULL THEN 'unreadable'
        WHEN listed.zip_code IS NULL THEN 'unlisted'
        WHEN regexp_full_match(incident_zip, '\d{5}') THEN 'kept'
        ELSE 'repaired'
    END AS outcome
FROM readings LEFT JOIN load_zip_domain AS listed ON listed.zip_code = number
