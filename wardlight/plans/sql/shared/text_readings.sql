-- Every text of the requests, the archive and the tax lots, read as a number and as a time.
-- uses: request_cells, extract_cells, lot_cells
WITH texts AS (
    SELECT value FROM request_cells
    UNION SELECT value FROM extract_cells WHERE side = 'archive'
    UNION SELECT value FROM lot_cells
), tested AS (
    SELECT value,
        regexp_replace(coalesce(value, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare,
        regexp_replace(bare, '\d+(_\d+)*', '9', 'g') AS shape,
        regexp_full_match(shape, '[+-]?9') AS is_int,
        regexp_full_match(shape, '(?i)[+-]?((9\.?|9?\.9)(e[+-]?9)?|inf|infinity|nan)') AS is_float,
        CASE WHEN regexp_full_match(
            value, '(?i)\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d [AP]M'
        ) THEN try_strptime(upper(value), '%m/%d/%Y %I:%M:%S %p') END AS moment
    FROM texts
)
SELECT value, is_int, is_float, moment IS NOT NULL AS is_datetime, moment,
    CASE WHEN is_int THEN try_cast(replace(bare, '_', '') AS BIGINT) END AS whole,
    CASE WHEN is_float THEN try_cast(replace(bare, '_', '') AS DOUBLE) END AS number,
    CASE
        WHEN is_int THEN 'int'
        WHEN is_float THEN 'float'
        WHEN moment IS NOT NULL THEN 'datetime'
        ELSE 'string'
    END AS base_type
FROM tested
