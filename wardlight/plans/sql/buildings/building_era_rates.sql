-- The mean of the yearly heating complaint rates in three eras.
-- uses: building_age_by_complaint_type
SELECT
    avg(complaints_per_building) FILTER (year_built < 1900) AS rate_before_1900,
    avg(complaints_per_building) FILTER (year_built < 1975) AS rate_before_1975,
    avg(complaints_per_building) FILTER (year_built >= 1975) AS rate_from_1975,
    rate_before_1975 / rate_from_1975 AS old_to_new_ratio,
    min(year_built) AS earliest_year
FROM building_age_by_complaint_type
WHERE complaint_type = 'HEATING'
