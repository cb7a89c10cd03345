-- Heat complaints per borough and month.
-- uses: parsed_requests
SELECT
    array_to_string([w[1] || lower(w[2:]) FOR w IN string_split(borough, ' ')], ' ') AS borough,
    month(created_at)::INT AS month_no,
    strftime(created_at, '%b') AS month_name,
    count(*) AS complaints
FROM parsed_requests
WHERE contains(lower(complaint_type), 'heat') AND borough <> 'None'
GROUP BY 1, 2, 3
