-- One row per cell of the tax lots.
SELECT column_name, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM tax_lots)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
