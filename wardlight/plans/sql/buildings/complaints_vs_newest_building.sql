-- Heating complaints per newest building for each year built.
-- uses: link_complaints_keep_unmatched, newest_building_per_address
WITH totals AS (SELECT year_built, count(*) AS total FROM newest_building_per_address GROUP BY ALL)
SELECT year_built, total, count(*) AS complaints,
    count(*) / total AS complaints_per_building
FROM link_complaints_keep_unmatched JOIN totals USING (year_built)
GROUP BY year_built, total
