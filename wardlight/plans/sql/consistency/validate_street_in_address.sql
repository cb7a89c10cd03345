-- Whether each request's street stands inside its address.
WITH cleaned AS (
    SELECT unique_key, incident_address, street_name, [
        upper(regexp_replace(coalesce(text, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g'))
        FOR text IN [incident_address, street_name]
    ] AS texts
    FROM service_requests
)
SELECT unique_key, incident_address, street_name,
    CASE
        WHEN list_has_any(texts, ['', 'N/A', 'UNSPECIFIED']) THEN 'n/a'
        WHEN contains(texts[1], texts[2]) THEN 'valid'
        ELSE 'invalid'
    END AS is_valid
FROM cleaned
