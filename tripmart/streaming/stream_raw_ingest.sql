-- The well-formed records with a pickup time, per archived file and pickup month.
-- uses: sources/trip_records
SELECT source_file,
       year(tpep_pickup_datetime)::INTEGER AS year, month(tpep_pickup_datetime)::INTEGER AS month,
       count(*) AS trip_count, sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue
FROM trip_records
WHERE status IN ('other_month', 'accepted')
GROUP BY ALL
