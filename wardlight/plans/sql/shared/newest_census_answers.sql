-- The newest figures of each geography and table.
-- uses: census_answers
SELECT * FROM census_answers
QUALIFY response_id = max(response_id) OVER (PARTITION BY geoid, table_id)
