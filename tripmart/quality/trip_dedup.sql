-- One row per set of trips with equal core columns.
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pulocationid, dolocationid, payment_type, fare_amount, total_amount,
       min(source_file) AS first_file, count(*) AS copies
FROM trips
GROUP BY ALL
