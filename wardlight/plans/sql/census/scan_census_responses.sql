-- The outcome of each saved call and the amount of data in it.
-- uses: census_bodies, census_answers
WITH counts AS (
    SELECT response_id, sum(list_count(map_values(estimates)))::BIGINT AS estimates
    FROM census_answers
    GROUP BY response_id
)
SELECT response_id, table_ids, outcome,
    CASE WHEN outcome = 'ok' THEN len(json_keys(body, '$.data')) END AS geographies,
    CASE WHEN outcome = 'ok' THEN coalesce(estimates, 0) END AS estimates
FROM census_bodies LEFT JOIN counts USING (response_id)
