-- Buildings from 1880 on in 136 equal bins of their year.
-- uses: newest_building_per_address
WITH years AS (
    SELECT year_built,
        if(min(year_built) OVER () = max(year_built) OVER (), 0.5, 0) AS margin,
        min(year_built) OVER () AS earliest, max(year_built) OVER () AS latest
    FROM newest_building_per_address
    WHERE year_built >= 1880
), binned AS (
    SELECT earliest - margin AS low, (latest + margin - low)::INT AS span,
        least(((year_built - low) * 136)::INT // span + 1, 136) AS bin_no
    FROM years
), bins AS (
    SELECT low::DOUBLE AS low, span / 136 AS width, unnest(range(1, 137))::INT AS bin_no
    FROM (SELECT DISTINCT low, span FROM binned)
)
SELECT bin_no, bins.low + (bin_no - 1) * width AS lower_edge,
    bins.low + bin_no * width AS upper_edge, count(span) AS buildings
FROM bins LEFT JOIN binned USING (bin_no)
GROUP BY ALL
