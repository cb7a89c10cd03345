-- All rows of both exports.
-- uses: read_archive_csv, request_texts
SELECT * FROM read_archive_csv
UNION ALL
SELECT * FROM request_texts
