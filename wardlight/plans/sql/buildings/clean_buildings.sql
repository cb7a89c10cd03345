-- Tax lots with a known year, a normalised address and the borough spelled out.
-- uses: borough_codes
SELECT lot_id,
    upper(regexp_replace(nullif(address, ''), '^[[:space:]]+|[[:space:]]+$', '', 'g')) AS address,
    known.borough,
    regexp_extract(year_built, '\d+')::INT AS year_built,
    zip_code, x_coord, y_coord
FROM tax_lots AS lot
LEFT JOIN borough_codes AS known ON known.borough_code = lot.borough
WHERE regexp_full_match(lot.year_built, '[[:space:]]*\d{1,4}[[:space:]]*')
  AND regexp_matches(lot.year_built, '[1-9]')
