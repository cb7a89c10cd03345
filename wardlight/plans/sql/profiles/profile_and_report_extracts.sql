-- The share of each label in each column of the two exports together.
-- uses: extract_cells, text_labels
WITH labelled AS (
    SELECT column_name, base_type, semantic_type, is_valid
    FROM extract_cells AS cell
    JOIN text_labels AS labels ON cell.value IS NOT DISTINCT FROM labels.value
), dominant AS (
    SELECT column_name, base_type AS dominant_type
    FROM labelled
    GROUP BY column_name, base_type
    QUALIFY 1 = row_number() OVER (
        PARTITION BY column_name
        ORDER BY count(*) DESC, list_position(['int', 'float', 'datetime', 'string'], base_type)
    )
)
SELECT column_name, base_type,
    if(base_type = dominant_type, semantic_type, 'unknown') AS semantic_type,
    if(base_type = dominant_type, is_valid, 'n/a') AS is_valid,
    count(*) AS cells,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS column_share
FROM labelled JOIN dominant USING (column_name)
GROUP BY 1, 2, 3, 4
