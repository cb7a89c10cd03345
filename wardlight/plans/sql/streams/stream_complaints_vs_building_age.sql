-- Once all requests have arrived, the stream has the result of the batch job.
-- uses: complaints_vs_building_age
SELECT * FROM complaints_vs_building_age
