-- Every cell of the requests under its column's inferred type.
-- uses: request_cells, infer_column_types, text_readings
SELECT unique_key, column_name, inferred_type AS stored_type,
    CASE WHEN stored_type = 'bigint' THEN whole END AS bigint_value,
    CASE WHEN stored_type = 'double' THEN number END AS double_value,
    CASE WHEN stored_type = 'timestamp' THEN moment END AS timestamp_value,
    CASE WHEN stored_type = 'string' AND value NOT IN ('', 'N/A') THEN value END AS string_value
FROM request_cells
JOIN infer_column_types USING (column_name)
LEFT JOIN text_readings USING (value)
WHERE table_name = 'service_requests'
