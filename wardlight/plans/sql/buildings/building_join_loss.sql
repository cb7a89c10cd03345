-- The share of heating complaints that find no building.
-- uses: link_complaints_keep_unmatched, newest_building_per_address
SELECT count(*) AS complaints,
    (SELECT count(*) FROM newest_building_per_address) AS buildings,
    count(year_built) AS linked,
    (linked - complaints) / nullif(complaints, 0) AS relative_change
FROM link_complaints_keep_unmatched
