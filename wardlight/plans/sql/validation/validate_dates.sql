-- The cells that are checked as dates, with the verdict of that one rule.
-- uses: request_cells, rule_matches
SELECT unique_key, column_name, value, semantic_type, is_valid
FROM request_cells
LEFT JOIN (SELECT * FROM rule_matches WHERE semantic_type = 'date') USING (value)
WHERE column_name IN ('created_date', 'closed_date', 'due_date', 'resolution_action_updated_date')
