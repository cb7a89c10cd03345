-- The non-null cells of general noise complaints per hour and column.
-- uses: parsed_requests, request_cells
WITH noise AS (
    SELECT DISTINCT unique_key, hour(created_at)::INT AS hour_of_day
    FROM parsed_requests
    WHERE complaint_type = 'Noise' AND created_at IS NOT NULL
)
SELECT hour_of_day, column_name, count(value) AS filled_cells
FROM request_cells JOIN noise USING (unique_key)
GROUP BY ALL
