-- The accepted records of all archived files.
-- uses: sources/trip_records
SELECT * EXCLUDE (source_file, status),
       year(tpep_pickup_datetime)::INTEGER AS year, month(tpep_pickup_datetime)::INTEGER AS month
FROM trip_records
WHERE status = 'accepted'
