-- Heat complaints per building for each year built and complaint type.
-- uses: link_complaints_to_buildings, clean_buildings
WITH totals AS (SELECT year_built, count(*) AS total FROM clean_buildings GROUP BY ALL)
SELECT year_built, complaint_type, total, count(*) AS complaints,
    count(*) / total AS complaints_per_building
FROM link_complaints_to_buildings JOIN totals USING (year_built)
GROUP BY year_built, complaint_type, total
