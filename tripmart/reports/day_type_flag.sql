-- The pickups of January 2019 with their day type.
-- uses: operators/labelled_trips
SELECT tpep_pickup_datetime, pulocationid, day_of_week, is_weekend
FROM labelled_trips
WHERE year = 2019 AND month = 1
