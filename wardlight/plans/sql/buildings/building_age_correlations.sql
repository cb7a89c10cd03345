-- The correlation of each pair of the four yearly measures.
-- uses: building_age_by_complaint_type
WITH measures AS (
    SELECT year_built,
        unnest(['year_built', 'total', 'complaints', 'complaints_per_building']) AS measure,
        unnest([year_built, total, complaints, complaints_per_building]) AS amount
    FROM building_age_by_complaint_type
    WHERE complaint_type = 'HEATING'
    -- A year without figures keeps all pairs listed when there are no other years.
    UNION ALL
    SELECT 0, unnest(['year_built', 'total', 'complaints', 'complaints_per_building']), NULL
)
SELECT a.measure AS measure_a, b.measure AS measure_b,
    CASE WHEN count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1
        THEN corr(a.amount, b.amount)
    END AS correlation
FROM measures AS a JOIN measures AS b USING (year_built)
GROUP BY a.measure, b.measure
