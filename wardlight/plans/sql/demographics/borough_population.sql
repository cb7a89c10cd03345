-- The residents of the ZIPs in which each borough has noise complaints.
-- uses: noise_vs_age
SELECT borough, count(*) AS zips,
    CASE WHEN bool_and(total IS NOT NULL) THEN sum(total)::BIGINT END AS population
FROM noise_vs_age JOIN census_age ON zip_code = zip_loc_code
GROUP BY borough
