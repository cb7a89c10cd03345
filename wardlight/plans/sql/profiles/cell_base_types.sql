-- Every cell of the requests with its type tests and its base type.
-- uses: request_cells, text_readings
SELECT unique_key, column_name, cell.value, is_int, is_float, is_datetime, base_type
FROM request_cells AS cell
JOIN text_readings AS reading ON cell.value IS NOT DISTINCT FROM reading.value
