-- The Mondays of January 2019 that have trips.
-- uses: operators/labelled_trips
SELECT DISTINCT daily_date
FROM labelled_trips
WHERE year = 2019 AND month = 1 AND day_of_week = 'Monday'
ORDER BY daily_date
