-- The reduced extract with each request once.
-- uses: reduced_requests
SELECT DISTINCT * FROM reduced_requests
