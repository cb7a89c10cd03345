-- Each place with each borough that lists it.
-- uses: borough_codes
WITH fields AS (
    SELECT [
        upper(regexp_replace(field, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
        FOR field IN string_split(line_text, ',')
    ] AS names
    FROM neighborhood_lines
), places AS (
    SELECT names[1] AS borough, unnest(names[2:]) AS place FROM fields
    UNION SELECT borough, borough FROM borough_codes
    UNION SELECT 'MANHATTAN', 'NEW YORK'
)
SELECT place, borough, borough_code, priority,
    priority = min(priority) OVER (PARTITION BY place) AS preferred
FROM places JOIN borough_codes USING (borough)
WHERE place <> ''
