-- The archive's records.
-- uses: archive_records
SELECT * EXCLUDE (line_no) FROM archive_records
