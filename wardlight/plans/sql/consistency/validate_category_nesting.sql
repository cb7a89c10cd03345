-- Each pairing of a category and its parent, set against the category's usual parent.
WITH pairs AS (
    SELECT 'agency_name' AS column_name, agency_name AS value, agency AS parent_value
    FROM service_requests
    UNION ALL
    SELECT 'complaint_descriptor', complaint_descriptor, complaint_type FROM service_requests
), counts AS (
    SELECT *, count(*) AS requests,
        coalesce(value, '') NOT IN ('', 'N/A', 'Unspecified')
            AND coalesce(parent_value, '') NOT IN ('', 'N/A', 'Unspecified') AS stated
    FROM pairs
    GROUP BY ALL
)
SELECT column_name, value, parent_value, requests,
    first_value(if(stated, parent_value, NULL)) OVER (
        PARTITION BY column_name, value ORDER BY stated DESC, requests DESC, parent_value
    ) AS usual_parent,
    CASE WHEN NOT stated THEN 'n/a' WHEN parent_value = usual_parent THEN 'valid' ELSE 'invalid' END
        AS is_valid
FROM counts
