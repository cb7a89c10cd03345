-- ZIPs and community boards under the rules zip_plus4, board and other.
-- uses: request_cells, load_zip_domain
SELECT unique_key, column_name, value,
    CASE
        WHEN value IS NULL OR value IN ('', 'Unspecified', 'N/A') THEN 'undeterminable'
        WHEN regexp_full_match(value, '\d{5}-\d{4}') THEN 'zip_plus4'
        WHEN regexp_matches(value, '^\d\d ') THEN 'board'
        ELSE 'other'
    END AS semantic_type,
    CASE
        WHEN semantic_type = 'undeterminable' THEN 'n/a'
        WHEN semantic_type = 'zip_plus4'
            AND try_cast(value[:5] AS INT) NOT IN (SELECT zip_code FROM load_zip_domain)
            THEN 'invalid'
        WHEN semantic_type = 'board' AND NOT regexp_full_match(
            value, '(0[1-9]|1[0-8]) (BRONX|BROOKLYN|MANHATTAN|QUEENS|STATEN ISLAND)'
        ) THEN 'invalid'
        ELSE 'valid'
    END AS is_valid
FROM request_cells
WHERE column_name IN ('incident_zip', 'community_board')
