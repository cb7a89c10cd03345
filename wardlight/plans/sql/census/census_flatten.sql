-- One row per newest estimate and margin of error.
-- uses: newest_census_answers
SELECT geoid, zip_loc_code, table_id,
    unnest(map_keys(estimates)) AS column_key, unnest(map_values(estimates)) AS amount
FROM newest_census_answers
UNION ALL
SELECT geoid, zip_loc_code, table_id,
    unnest(map_keys(margins)) || '_moe', unnest(map_values(margins))
FROM newest_census_answers
