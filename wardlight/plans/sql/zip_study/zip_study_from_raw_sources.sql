-- Heat and noise complaints of both exports per ZIP, against its census figures.
-- uses: append_request_extracts, load_gazetteer, census_flatten
WITH complaints AS (
    SELECT incident_zip AS zip_code,
        count(*) FILTER (lower(complaint_type) LIKE '%heat%') AS heat_complaints,
        count(*) FILTER (
            lower(complaint_type) LIKE '%noise%' AND upper(city) IN (SELECT place FROM load_gazetteer)
        ) AS noise_complaints
    FROM append_request_extracts
    GROUP BY incident_zip
), figures AS (
    SELECT *, CASE WHEN table_id = 'B01001' AND regexp_full_match(column_key, 'B01001\d{3}')
        THEN try_cast(column_key[7:] AS INT) END AS n,
        n BETWEEN 7 AND 25 OR n BETWEEN 31 AND 49 AS adult,
        n BETWEEN 7 AND 11 OR n BETWEEN 31 AND 35 AS young
    FROM census_flatten
), areas AS (
    SELECT geoid,
        max(amount) FILTER (table_id = 'B19013' AND column_key = 'B19013001') AS income,
        max(amount) FILTER (n = 1) AS population,
        CASE WHEN count(amount) FILTER (adult) = 38 THEN sum(amount) FILTER (adult) END AS adults,
        sum(amount) FILTER (young) / nullif(adults, 0) AS millennial_share
    FROM figures
    GROUP BY geoid
)
SELECT zip_code, income, population, adults, millennial_share, heat_complaints, noise_complaints,
    heat_complaints / nullif(population, 0) AS heat_per_person,
    noise_complaints / nullif(adults, 0) AS noise_per_adult
FROM complaints JOIN areas ON geoid = '86000US' || zip_code
WHERE heat_complaints + noise_complaints > 0
