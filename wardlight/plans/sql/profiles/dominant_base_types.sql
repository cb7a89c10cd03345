-- Each column's most frequent base type, with and without its nulls.
-- uses: cell_base_types
WITH counts AS (
    SELECT column_name, base_type, count(*) AS cells, count(value) AS filled,
        list_position(['int', 'float', 'datetime', 'string'], base_type) AS place
    FROM cell_base_types
    GROUP BY column_name, base_type
)
SELECT column_name,
    first(base_type ORDER BY cells DESC, place) AS dominant_type,
    max(cells) AS dominant_cells,
    first(base_type ORDER BY filled DESC, place) FILTER (filled > 0) AS dominant_type_non_null
FROM counts
GROUP BY column_name
