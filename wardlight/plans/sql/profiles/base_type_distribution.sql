-- The percentage of each column that has each base type.
-- uses: cell_base_types
SELECT column_name, base_type,
    100 * count(*) / (SELECT count(*) FROM service_requests) AS frequency_percentile
FROM cell_base_types
GROUP BY column_name, base_type
