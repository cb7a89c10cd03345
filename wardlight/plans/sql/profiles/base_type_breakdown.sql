-- The shares of the four base types in each column.
-- uses: cell_base_types
SELECT column_name,
    avg((base_type = 'int')::INT) AS percent_int,
    avg((base_type = 'float')::INT) AS percent_float,
    avg((base_type = 'datetime')::INT) AS percent_datetime,
    avg((base_type = 'string')::INT) AS percent_string
FROM cell_base_types
GROUP BY column_name
