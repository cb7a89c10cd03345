-- One row per key: the later export's, or else the archive's last.
-- uses: archive_records
WITH keyed AS (
    SELECT * REPLACE (try_cast(unique_key AS BIGINT) AS unique_key)
    FROM archive_records
    WHERE regexp_full_match(unique_key, '\d{1,18}')
), archived AS (
    SELECT * EXCLUDE (line_no) FROM keyed
    QUALIFY line_no = max(line_no) OVER (PARTITION BY unique_key)
)
SELECT *, 'archive' AS origin FROM archived ANTI JOIN service_requests USING (unique_key)
UNION ALL
SELECT DISTINCT *, if(unique_key IN (SELECT unique_key FROM archived), 'replaced', 'inserted')
FROM service_requests
