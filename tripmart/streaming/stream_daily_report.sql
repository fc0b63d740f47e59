-- Trips and revenue per pickup date and destination borough.
-- uses: operators/labelled_trips
SELECT trip_date, do_borough, count(*) AS trip_count, sum(revenue)::DOUBLE AS total_revenue
FROM labelled_trips
WHERE trip_date IS NOT NULL
GROUP BY ALL
