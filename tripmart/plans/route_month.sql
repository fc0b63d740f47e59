-- Route totals per pickup month over the well-formed records of all archived files.
-- uses: sources/trip_records
SELECT year(tpep_pickup_datetime)::INTEGER AS year, month(tpep_pickup_datetime)::INTEGER AS month,
       pulocationid, dolocationid, count(vendorid) AS trip_count,
       avg(trip_distance::DECIMAL(18, 2)) AS avg_distance,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM trip_records
WHERE status IN ('no_pickup', 'other_month', 'accepted')
GROUP BY ALL
