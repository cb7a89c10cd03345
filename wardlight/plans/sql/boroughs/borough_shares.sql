-- Each borough's share of the requests before and after the repair.
-- uses: repair_boroughs
SELECT stage, borough, count(*) AS requests,
    count(*) / (SELECT count(*) FROM service_requests) AS request_share
FROM (
    SELECT 'before' AS stage, borough FROM service_requests WHERE borough IS NOT NULL
    UNION ALL
    SELECT 'after', borough FROM repair_boroughs
)
GROUP BY stage, borough
