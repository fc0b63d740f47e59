-- The calendar fields of every trip.
-- uses: operators/labelled_trips
SELECT tpep_pickup_datetime, year, month, daily_date, hour, day_of_week, day_of_week_order,
       is_weekend
FROM labelled_trips
