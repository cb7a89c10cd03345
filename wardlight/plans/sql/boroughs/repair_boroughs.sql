-- Each request's borough before and after the repair.
-- uses: repaired_requests
SELECT unique_key, city, orig_borough, borough FROM repaired_requests
