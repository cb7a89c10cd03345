-- Heat complaints per resident and median income, by ZIP.
SELECT incident_zip AS zip_code, median_income AS income, total AS population,
    count(*) AS complaints, count(*) / nullif(total, 0) AS complaints_per_person
FROM census_income
JOIN census_age USING (zip_loc_code)
JOIN service_requests ON incident_zip = zip_loc_code
WHERE contains(lower(complaint_type), 'heat')
GROUP BY incident_zip, median_income, total
