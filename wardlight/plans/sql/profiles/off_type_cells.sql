-- The cells that lack their column's dominant type.
-- uses: cell_base_types, dominant_base_types
SELECT unique_key, column_name, value, base_type, dominant_type
FROM cell_base_types JOIN dominant_base_types USING (column_name)
WHERE base_type <> dominant_type
