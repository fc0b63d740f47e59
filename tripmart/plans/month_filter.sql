-- The core columns of the trips of February 2025, with their partition.
-- uses: operators/labelled_trips
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pulocationid, dolocationid, payment_type, fare_amount, total_amount, year, month
FROM labelled_trips
WHERE year = 2025 AND month = 2
