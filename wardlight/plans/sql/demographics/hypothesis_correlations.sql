-- The correlation behind each of the four questions.
-- uses: complaints_vs_building_age, heat_vs_income, noise_vs_age
WITH hypotheses (hypothesis) AS (
    VALUES ('year_built_vs_heat'), ('income_vs_heat'), ('youth_vs_noise'), ('population_vs_noise')
), points (hypothesis, x, y) AS (
    SELECT 'year_built_vs_heat', year_built, complaints_per_building FROM complaints_vs_building_age
    UNION ALL
    SELECT 'income_vs_heat', income, complaints_per_person FROM heat_vs_income
    UNION ALL
    SELECT 'youth_vs_noise', millennial_share, complaints_per_adult FROM noise_vs_age
    UNION ALL
    SELECT 'population_vs_noise', total, sum(complaints)
    FROM noise_vs_age JOIN census_age ON zip_code = zip_loc_code
    GROUP BY zip_code, total
)
SELECT hypothesis, count(x) AS pairs,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM hypotheses
LEFT JOIN (SELECT * FROM points WHERE x IS NOT NULL AND y IS NOT NULL) USING (hypothesis)
GROUP BY hypothesis
