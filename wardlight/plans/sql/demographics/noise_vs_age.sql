-- Noise complaints per adult and the cohorts, by borough and ZIP.
-- uses: repaired_requests, age_cohorts
WITH noise AS (
    SELECT borough, incident_zip AS zip_code, count(*) AS complaints
    FROM repaired_requests
    WHERE contains(lower(complaint_type), 'noise') AND borough <> 'None'
    GROUP BY ALL
)
SELECT borough, zip_code, complaints, millennials, gen_x, boomers, millennial_share,
    complaints / nullif(millennials + gen_x + boomers, 0) AS complaints_per_adult
FROM noise JOIN age_cohorts USING (zip_code)
