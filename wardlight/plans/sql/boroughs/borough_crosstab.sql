-- Requests by their borough after and before the repair, zeros included.
-- uses: repair_boroughs
WITH counts AS (
    SELECT borough, orig_borough, count(*) AS requests
    FROM repair_boroughs
    WHERE borough <> 'None' AND orig_borough IS NOT NULL
    GROUP BY ALL
), combinations AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT borough) FROM counts)) AS borough, orig_borough
    FROM counts
)
SELECT borough, orig_borough, coalesce(requests, 0) AS requests
FROM combinations LEFT JOIN counts USING (borough, orig_borough)
