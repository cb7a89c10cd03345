-- The repaired requests with their times and coordinates read.
-- uses: repaired_requests, text_readings
SELECT request.*, created.moment AS created_at, closed.moment AS closed_at,
    CASE WHEN isfinite(east.number) THEN east.number END AS x,
    CASE WHEN isfinite(north.number) THEN north.number END AS y
FROM repaired_requests AS request
LEFT JOIN text_readings AS created ON created.value = created_date
LEFT JOIN text_readings AS closed ON closed.value = closed_date
LEFT JOIN text_readings AS east ON east.value = longitude
LEFT JOIN text_readings AS north ON north.value = latitude
