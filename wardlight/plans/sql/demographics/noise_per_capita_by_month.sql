-- Noise complaints per resident by borough and month.
-- uses: parsed_requests, borough_population
SELECT borough, month(created_at)::INT AS month_no, strftime(created_at, '%b') AS month_name,
    count(*) AS complaints, population, count(*) / nullif(population, 0) AS proportion
FROM parsed_requests JOIN borough_population USING (borough)
WHERE contains(lower(complaint_type), 'noise')
GROUP BY borough, month_no, month_name, population
