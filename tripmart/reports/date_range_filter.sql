-- The core columns of the trips of January 2019.
-- uses: operators/labelled_trips
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pulocationid, dolocationid, payment_type, fare_amount, total_amount
FROM labelled_trips
WHERE daily_date BETWEEN '2019-01-01' AND '2019-01-31'
