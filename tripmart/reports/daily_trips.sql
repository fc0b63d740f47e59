-- Trips per day of February 2025.
-- uses: operators/labelled_trips
SELECT trip_date, count(*) AS trip_count
FROM labelled_trips
WHERE year = 2025 AND month = 2
GROUP BY trip_date
ORDER BY trip_date
