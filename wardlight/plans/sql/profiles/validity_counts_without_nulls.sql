-- The valid, invalid and unjudged cells per column and semantic type, when nulls have no vote.
-- uses: request_cells, text_labels, dominant_base_types
WITH judged AS (
    SELECT column_name, semantic_type AS label, is_valid,
        base_type = coalesce(dominant_type_non_null, 'string') AS fits
    FROM request_cells AS cell
    JOIN text_labels AS labels ON cell.value IS NOT DISTINCT FROM labels.value
    JOIN dominant_base_types USING (column_name)
)
SELECT column_name, if(fits, label, 'unknown') AS semantic_type,
    count(*) FILTER (fits AND is_valid = 'valid') AS count_valid_semantic,
    count(*) FILTER (fits AND is_valid = 'invalid') AS count_invalid_semantic,
    count(*) FILTER (NOT fits OR is_valid = 'n/a') AS count_na_semantic
FROM judged
GROUP BY ALL
