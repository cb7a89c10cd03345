-- Each column's distinct values with their counts and their own labels.
-- uses: request_cells, text_labels
SELECT column_name, cell.value, count(*) AS cells, base_type, semantic_type, is_valid
FROM request_cells AS cell
JOIN text_labels AS labels ON cell.value IS NOT DISTINCT FROM labels.value
GROUP BY ALL
