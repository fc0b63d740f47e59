-- Route totals per quarter and year, straight from the trips.
-- uses: operators/labelled_trips
SELECT year, period, pulocationid, dolocationid, count(vendorid) AS trip_count,
       avg(miles) AS avg_distance, sum(revenue)::DOUBLE AS total_revenue
FROM (SELECT *, unnest(['Q' || quarter(trip_date), 'year']) AS period FROM labelled_trips)
WHERE year IS NOT NULL
GROUP BY ALL
