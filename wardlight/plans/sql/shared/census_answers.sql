-- The figures of each usable response, one row per geography and table.
-- uses: census_bodies
WITH areas AS (
    SELECT response_id, unnest(map_entries((body -> 'data')::MAP(VARCHAR, JSON))) AS area
    FROM census_bodies
    WHERE outcome = 'ok'
), parts AS (
    SELECT response_id, area.key AS geoid,
        unnest(map_entries(area.value::MAP(VARCHAR, JSON))) AS part
    FROM areas
)
SELECT response_id, geoid, string_split(geoid, 'US')[-1] AS zip_loc_code, part.key AS table_id,
    (part.value -> 'estimate')::MAP(VARCHAR, DOUBLE) AS estimates,
    (part.value -> 'error')::MAP(VARCHAR, DOUBLE) AS margins
FROM parts
