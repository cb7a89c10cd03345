-- Every cell of the requests with its three labels.
-- uses: request_cells, text_labels, dominant_base_types
SELECT id, column_name, cell.value, base_type,
    if(base_type = dominant_type, semantic_type, 'unknown') AS semantic_type,
    if(base_type = dominant_type, is_valid, 'n/a') AS is_valid
FROM request_cells AS cell
JOIN text_labels AS labels ON cell.value IS NOT DISTINCT FROM labels.value
JOIN dominant_base_types USING (column_name)
