-- The cells that are checked as boroughs, with the verdict of that one rule.
-- uses: request_cells, rule_matches
SELECT unique_key, column_name, value, semantic_type, is_valid
FROM request_cells
LEFT JOIN (SELECT * FROM rule_matches WHERE semantic_type = 'borough') USING (value)
WHERE column_name IN ('borough', 'park_borough', 'taxi_company_borough')
