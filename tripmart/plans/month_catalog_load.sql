-- The route totals of January and February 2025, each from its own file.
-- uses: operators/labelled_trips
SELECT year, month, pulocationid, dolocationid, count(vendorid) AS trip_count,
       avg(miles) AS avg_distance, sum(revenue)::DOUBLE AS total_revenue
FROM labelled_trips
WHERE source_file = own_file AND year = 2025 AND month IN (1, 2)
GROUP BY ALL
