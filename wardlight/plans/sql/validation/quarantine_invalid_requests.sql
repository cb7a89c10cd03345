-- The requests with a date, ZIP or coordinate that is neither missing nor valid.
-- uses: request_cells, rule_matches
WITH checks (place, column_name, semantic_type) AS (
    VALUES
        (1, 'created_date', 'date'),
        (2, 'closed_date', 'date'),
        (3, 'incident_zip', 'zip'),
        (4, 'latitude', 'coordinate'),
        (5, 'longitude', 'coordinate')
)
SELECT unique_key, string_agg(column_name, ',' ORDER BY place) AS failed_columns,
    count(*)::INT AS failures
FROM request_cells
JOIN checks USING (column_name)
LEFT JOIN rule_matches USING (value, semantic_type)
WHERE value NOT IN ('', 'N/A', 'Unspecified') AND is_valid IS DISTINCT FROM 'valid'
GROUP BY id, unique_key
