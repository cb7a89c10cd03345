-- The reduced extract as it comes back from CSV.
-- uses: reduced_requests
SELECT unique_key, nullif(COLUMNS(* EXCLUDE (unique_key)), '') FROM reduced_requests
