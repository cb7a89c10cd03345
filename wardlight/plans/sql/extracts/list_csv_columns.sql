-- The fields of the archive's header.
WITH header AS (
    SELECT string_split(arg_min(line_text, line_no), ',') AS fields FROM archive_lines
), names AS (
    SELECT generate_subscripts(fields, 1)::INT AS ordinal,
        regexp_replace(unnest(fields), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS column_name
    FROM header
)
SELECT ordinal, column_name,
    if(regexp_matches(column_name, '^[A-Za-z]'), '', 'X')
        || regexp_replace(column_name, '[^A-Za-z0-9_]', '_', 'g') AS safe_name
FROM names
