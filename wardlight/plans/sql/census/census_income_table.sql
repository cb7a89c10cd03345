-- Each geography's median household income and its rank from the poorest.
-- uses: newest_census_answers
SELECT geoid, zip_loc_code, estimates['B19013001'] AS median_household_income,
    rank() OVER (ORDER BY median_household_income NULLS LAST) AS income_rank
FROM newest_census_answers
WHERE table_id = 'B19013'
