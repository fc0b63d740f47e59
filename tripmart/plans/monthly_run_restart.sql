-- What uninterrupted runs of January and February 2025 store and report.
-- uses: operators/labelled_trips
SELECT year, month, count(*) AS stored_trips,
       count(DISTINCT [pulocationid, dolocationid]) AS stored_routes,
       count(DISTINCT trip_date) AS report_days, count(*) AS report_trips,
       sum(revenue)::DOUBLE AS report_revenue
FROM labelled_trips
WHERE source_file = own_file AND year = 2025 AND month IN (1, 2)
GROUP BY ALL
