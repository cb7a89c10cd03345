-- Requests per day of the month.
-- uses: parsed_requests
SELECT day(created_at)::INT AS day_of_month, count(*) AS requests
FROM parsed_requests
WHERE created_at IS NOT NULL
GROUP BY ALL
