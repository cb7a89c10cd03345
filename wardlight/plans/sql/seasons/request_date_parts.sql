-- The parts of each request's creation time.
-- uses: parsed_requests
SELECT unique_key, created_date,
    year(created_at)::INT AS year_no,
    month(created_at)::INT AS month_no,
    strftime(created_at, '%b') AS month_name,
    day(created_at)::INT AS day_of_month,
    dayofyear(created_at)::INT AS day_of_year,
    hour(created_at)::INT AS hour_of_day
FROM parsed_requests
