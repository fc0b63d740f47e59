-- The totals of February 2025 for every subset of the four dashboard filters.
-- uses: operators/labelled_trips
SELECT grouping(pu_borough, do_borough, payment_type, is_weekend)::INTEGER AS rolled_up,
       pu_borough, do_borough, payment_type, is_weekend, count(*) AS trip_count,
       sum(revenue)::DOUBLE AS total_revenue, avg(fare) AS avg_fare
FROM labelled_trips
WHERE year = 2025 AND month = 2
GROUP BY CUBE (pu_borough, do_borough, payment_type, is_weekend)
HAVING count(*) > 0
