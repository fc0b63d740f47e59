-- The route totals of every pickup month.
-- uses: operators/labelled_trips
SELECT year, month, pulocationid, dolocationid, count(vendorid) AS trip_count,
       avg(miles) AS avg_distance, sum(revenue)::DOUBLE AS total_revenue
FROM labelled_trips
WHERE year IS NOT NULL
GROUP BY ALL
