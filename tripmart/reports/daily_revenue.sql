-- Revenue per day of February 2025.
-- uses: operators/labelled_trips
SELECT trip_date, sum(revenue)::DOUBLE AS total_revenue
FROM labelled_trips
WHERE year = 2025 AND month = 2
GROUP BY trip_date
ORDER BY trip_date
