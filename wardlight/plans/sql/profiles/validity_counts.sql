-- The valid, invalid and unjudged cells per column and semantic type.
-- uses: profile_all_columns
SELECT column_name, semantic_type,
    count(*) FILTER (is_valid = 'valid') AS count_valid_semantic,
    count(*) FILTER (is_valid = 'invalid') AS count_invalid_semantic,
    count(*) FILTER (is_valid = 'n/a') AS count_na_semantic
FROM profile_all_columns
GROUP BY column_name, semantic_type
