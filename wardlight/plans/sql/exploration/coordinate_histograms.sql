-- Ten equal bins over the range of each coordinate.
-- uses: request_cells, text_readings
WITH numbers AS (
    SELECT column_name, number
    FROM request_cells JOIN text_readings USING (value)
    WHERE column_name IN ('latitude', 'longitude') AND isfinite(number)
), ranges AS (
    SELECT column_name, if(min(number) = max(number), 0.5, 0) AS margin,
        min(number) - margin AS low, (max(number) + margin - low) / 10 AS width
    FROM numbers
    GROUP BY column_name
), bins AS (
    SELECT column_name, bin_no,
        low + (bin_no - 1) * width AS lower_edge, low + bin_no * width AS upper_edge
    FROM (SELECT *, unnest(range(1, 11))::INT AS bin_no FROM ranges)
)
SELECT bins.*, count(number) AS requests
FROM bins
LEFT JOIN numbers ON numbers.column_name = bins.column_name
    AND number >= lower_edge AND (number < upper_edge OR bin_no = 10)
GROUP BY ALL
