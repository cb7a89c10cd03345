-- One row per cell of the two exports, with empty text as null.
-- uses: read_archive_csv, request_texts
SELECT side, column_name, value
FROM (
    SELECT 'archive' AS side, * FROM read_archive_csv
    UNION ALL
    SELECT 'current', * FROM request_texts
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (side))))
