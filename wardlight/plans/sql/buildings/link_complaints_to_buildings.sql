-- Every pair of a heat complaint and a building at its address.
-- uses: clean_heat_complaints, clean_buildings
SELECT unique_key, complaint_type, address, borough, lot_id, year_built
FROM clean_heat_complaints JOIN clean_buildings USING (address, borough)
