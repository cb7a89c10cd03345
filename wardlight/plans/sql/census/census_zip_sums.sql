-- Residents per ZIP and age band.
-- uses: census_flatten, census_labels
SELECT zip_loc_code AS zip_code, short_name, sum(amount) AS residents
FROM census_flatten JOIN census_labels USING (table_id, column_key)
WHERE table_id = 'B01001' AND length(zip_loc_code) = 5 AND short_name IS NOT NULL
GROUP BY ALL
