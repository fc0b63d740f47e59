-- The route totals of February 2025, from any file.
-- uses: operators/labelled_trips
SELECT year, month, pulocationid, dolocationid, count(vendorid) AS trip_count,
       avg(miles) AS avg_distance, sum(revenue)::DOUBLE AS total_revenue
FROM labelled_trips
WHERE year = 2025 AND month = 2
GROUP BY ALL
