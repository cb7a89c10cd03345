-- The shape of the request table and each column's nulls.
-- uses: request_cells
WITH fields AS (
    SELECT name AS column_name, (cid + 1)::INT AS ordinal FROM pragma_table_info('service_requests')
)
SELECT column_name, ordinal, count(id) AS row_count, (count(*) OVER ())::INT AS column_count,
    count(id) - count(value) AS null_cells,
    null_cells / nullif(row_count, 0) AS null_fraction
FROM fields LEFT JOIN request_cells USING (column_name)
GROUP BY column_name, ordinal
