-- Requests per hour of the day, in three series.
-- uses: parsed_requests
WITH hours AS (SELECT hour(created_at)::INT AS hour_of_day, complaint_type FROM parsed_requests)
SELECT series, hour_of_day, count(*) AS requests
FROM (
    SELECT 'all' AS series, * FROM hours WHERE hour_of_day >= 0
    UNION ALL
    SELECT 'without_midnight', * FROM hours WHERE hour_of_day > 0
    UNION ALL
    SELECT 'residential_noise', * FROM hours
    WHERE hour_of_day > 0 AND complaint_type = 'Noise - Residential'
)
GROUP BY ALL
