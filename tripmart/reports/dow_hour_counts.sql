-- Trips per weekday and hour in January 2019.
-- uses: operators/labelled_trips
SELECT day_of_week_order, day_of_week, hour, count(*) AS trip_count
FROM labelled_trips
WHERE year = 2019 AND month = 1
GROUP BY ALL
