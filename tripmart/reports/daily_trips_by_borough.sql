-- Daily trips by destination borough in January 2019.
-- uses: operators/labelled_trips
SELECT daily_date, day_of_week_order, do_borough, count(*) AS trip_count
FROM labelled_trips
WHERE year = 2019 AND month = 1
GROUP BY ALL
