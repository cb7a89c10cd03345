-- The columns of each table's newest outline, labelled with their ancestors.
-- uses: census_bodies
WITH RECURSIVE descriptions AS (
    SELECT response_id, unnest(map_entries((body -> 'tables')::MAP(VARCHAR, JSON))) AS description
    FROM census_bodies
    WHERE outcome = 'ok'
), newest AS (
    SELECT description.key AS table_id, arg_max(description.value, response_id) AS outline
    FROM descriptions
    GROUP BY ALL
), entries AS (
    SELECT table_id, entry.key AS column_key, (entry.value ->> 'indent')::INT AS indent,
        trim(entry.value ->> 'name', ':') AS short_name
    FROM (
        SELECT table_id, unnest(map_entries((outline -> 'columns')::MAP(VARCHAR, JSON))) AS entry
        FROM newest
    )
), children AS (
    SELECT *, (
        SELECT max(earlier.column_key) FROM entries AS earlier
        WHERE earlier.table_id = own.table_id
          AND earlier.column_key < own.column_key AND earlier.indent < own.indent
    ) AS parent_key
    FROM entries AS own
), labelled AS (
    SELECT *, short_name AS full_label FROM children WHERE parent_key IS NULL
    UNION ALL
    SELECT child.*, parent.full_label || ' ' || child.short_name
    FROM children AS child
    JOIN labelled AS parent
        ON parent.table_id = child.table_id AND parent.column_key = child.parent_key
)
SELECT * EXCLUDE (parent_key) FROM labelled
