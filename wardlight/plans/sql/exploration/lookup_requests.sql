-- The requests with the example keys, each with its number of copies.
SELECT *, count(*) AS copies
FROM service_requests
WHERE unique_key IN (20040000000, 20040000600, 20040001400, 7)
GROUP BY ALL
