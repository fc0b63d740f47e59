-- Each month's headline figures, relative to the calendar month before.
-- uses: operators/labelled_trips
WITH monthly AS (
    SELECT year, month, count(*) AS trip_count, count(DISTINCT trip_date) AS active_days,
           sum(revenue)::DOUBLE AS total_revenue, avg(fare) AS avg_fare
    FROM labelled_trips
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, later.trip_count / earlier.trip_count AS trips_ratio,
       later.total_revenue / nullif(earlier.total_revenue, 0) AS revenue_ratio
FROM monthly AS later
LEFT JOIN monthly AS earlier
    ON earlier.year * 12 + earlier.month + 1 = later.year * 12 + later.month
