-- All newest estimates of the ZIP 00211.
-- uses: newest_census_answers, census_labels
WITH figures AS (
    SELECT *, unnest(map_keys(estimates)) AS column_key
    FROM newest_census_answers
    WHERE geoid = '86000US00211'
)
SELECT table_id, column_key, full_label,
    estimates[column_key] AS estimate, margins[column_key] AS margin_of_error
FROM figures LEFT JOIN census_labels USING (table_id, column_key)
