-- The seconds from each request's creation to its later times.
-- uses: text_readings
SELECT unique_key, column_name, cell.value, created_date,
    date_diff('second', created.moment, later.moment) AS seconds_after,
    CASE WHEN seconds_after > 0 THEN 'valid' WHEN seconds_after <= 0 THEN 'invalid' ELSE 'n/a' END
        AS is_valid
FROM (
    FROM service_requests UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (closed_date, due_date, resolution_action_updated_date)
    )
) AS cell
LEFT JOIN text_readings AS created ON created.value = created_date
LEFT JOIN text_readings AS later ON later.value = cell.value
