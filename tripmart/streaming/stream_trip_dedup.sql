-- The different records among the trips with a pickup time.
SELECT DISTINCT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
       trip_distance, pulocationid, dolocationid, payment_type, fare_amount, total_amount
FROM trips
WHERE tpep_pickup_datetime IS NOT NULL
