-- The state's ZIP codes as numbers.
SELECT DISTINCT regexp_extract(field, '\d+')::INT AS zip_code
FROM (SELECT line_no, split_part(line_text, chr(9), 1) AS field FROM state_zip_lines)
WHERE line_no > (SELECT min(line_no) FROM state_zip_lines)
  AND regexp_full_match(field, '[[:space:]]*\d{1,5}[[:space:]]*')
