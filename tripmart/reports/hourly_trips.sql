-- Trips per hour of the day in February 2025.
-- uses: operators/labelled_trips
SELECT hour, count(*) AS trip_count
FROM labelled_trips
WHERE year = 2025 AND month = 2
GROUP BY hour
ORDER BY hour
