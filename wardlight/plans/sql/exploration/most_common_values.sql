-- Each column's most frequent value.
-- uses: request_cells
SELECT column_name, value, count(*) AS cells
FROM request_cells
WHERE value IS NOT NULL
GROUP BY column_name, value
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
