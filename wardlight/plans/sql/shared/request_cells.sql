-- One row per cell of the requests, with the id and the key of its row.
SELECT id, row_key AS unique_key, column_name, value
FROM (
    SELECT row_number() OVER (ORDER BY unique_key) - 1 AS id, unique_key AS row_key,
        COLUMNS(*)::VARCHAR
    FROM service_requests
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, row_key))))
