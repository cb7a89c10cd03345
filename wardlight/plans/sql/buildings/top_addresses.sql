-- The ten most frequent addresses of the requests and of the buildings.
-- uses: clean_buildings
WITH addresses (side, address) AS (
    SELECT 'requests',
        upper(regexp_replace(nullif(incident_address, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g'))
    FROM service_requests
    UNION ALL
    SELECT 'buildings', address FROM clean_buildings
), gaps AS (
    SELECT side, avg((address IS NULL)::INT) AS null_share FROM addresses GROUP BY side
)
SELECT side,
    (row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, address))::INT AS rank_no,
    address, count(*) AS row_count, null_share
FROM addresses JOIN gaps USING (side)
WHERE address IS NOT NULL
GROUP BY side, address, null_share
QUALIFY rank_no <= 10
