-- Every heating complaint with the year of its newest building, if any.
-- uses: clean_heat_complaints, newest_building_per_address
SELECT unique_key, address, borough, year_built, year_built IS NOT NULL AS is_matched
FROM clean_heat_complaints LEFT JOIN newest_building_per_address USING (address, borough)
WHERE complaint_type = 'HEATING'
