-- Least-squares lines of noise per adult on the millennial share.
-- uses: noise_vs_age
WITH points AS (
    SELECT unnest([borough, 'ALL']) AS borough, millennial_share AS x, complaints_per_adult AS y
    FROM noise_vs_age
    WHERE millennial_share IS NOT NULL AND complaints_per_adult IS NOT NULL
)
SELECT borough, count(*) AS points,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY borough
