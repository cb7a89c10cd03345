-- Heat complaints with a repaired borough and a normalised address.
-- uses: repaired_requests
SELECT unique_key, complaint_type, incident_address,
    upper(regexp_replace(nullif(incident_address, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g'))
        AS address,
    borough
FROM repaired_requests
WHERE complaint_type LIKE '%HEAT%'
