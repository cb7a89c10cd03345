-- The cells that are checked as coordinates, with the verdict of that one rule.
-- uses: request_cells, rule_matches
SELECT unique_key, column_name, value, semantic_type, is_valid
FROM request_cells
LEFT JOIN (SELECT * FROM rule_matches WHERE semantic_type = 'coordinate') USING (value)
WHERE column_name IN ('latitude', 'longitude')
