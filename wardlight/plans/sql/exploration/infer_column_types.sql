-- The narrowest type that fits all present values of each column.
-- uses: request_cells, lot_cells, text_readings
WITH fields (table_name, column_name) AS (
    SELECT 'service_requests', name FROM pragma_table_info('service_requests')
    UNION ALL
    SELECT 'tax_lots', name FROM pragma_table_info('tax_lots')
), cells AS (
    SELECT 'service_requests' AS table_name, column_name, value FROM request_cells
    UNION ALL
    SELECT 'tax_lots', column_name, value FROM lot_cells
), present AS (
    SELECT * FROM cells JOIN text_readings USING (value) WHERE value NOT IN ('', 'N/A')
)
SELECT table_name, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN column_name IN ('incident_zip', 'school_zip', 'zip_code') THEN 'string'
        WHEN count(whole) = count(value) THEN 'bigint'
        WHEN bool_and(is_float) THEN 'double'
        WHEN bool_and(is_datetime) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(value) AS present_cells
FROM fields LEFT JOIN present USING (table_name, column_name)
GROUP BY table_name, column_name
