-- The trips of January 2019 with zone texts and calendar fields.
-- uses: operators/labelled_trips
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pulocationid, dolocationid, payment_type, fare_amount, total_amount,
       pu_borough, pu_zone, pu_service_zone, do_borough, do_zone, do_service_zone,
       daily_date, hour, day_of_week, day_of_week_order
FROM labelled_trips
WHERE year = 2019 AND month = 1
