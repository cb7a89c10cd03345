-- Heating complaints per day of the year.
-- uses: parsed_requests
SELECT dayofyear(created_at)::INT AS day_of_year, count(*) AS complaints
FROM parsed_requests
WHERE complaint_type = 'HEATING' AND created_at IS NOT NULL
GROUP BY ALL
