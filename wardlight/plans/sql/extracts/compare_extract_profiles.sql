-- How far the two exports differ in the base types and the nulls of each column.
-- uses: extract_cells, text_readings
WITH shares AS (
    SELECT side, column_name, base_type,
        list_position(['int', 'float', 'datetime', 'string'], base_type) AS place,
        count(*) / sum(count(*)) OVER whole_column AS type_share,
        (count(*) - count(cell.value)) / sum(count(*)) OVER whole_column AS null_share
    FROM extract_cells AS cell
    JOIN text_readings AS reading ON cell.value IS NOT DISTINCT FROM reading.value
    GROUP BY side, column_name, base_type
    WINDOW whole_column AS (PARTITION BY side, column_name)
)
SELECT column_name,
    first(base_type ORDER BY a.type_share DESC NULLS LAST, place) AS archive_type,
    first(base_type ORDER BY c.type_share DESC NULLS LAST, place) AS current_type,
    sum(a.null_share) AS archive_null_share,
    sum(c.null_share) AS current_null_share,
    sum(abs(coalesce(a.type_share, 0) - coalesce(c.type_share, 0))) / 2 AS type_shift
FROM (SELECT * FROM shares WHERE side = 'archive') AS a
FULL JOIN (SELECT * FROM shares WHERE side = 'current') AS c USING (column_name, base_type, place)
GROUP BY column_name
HAVING count(a.side) > 0 AND count(c.side) > 0
