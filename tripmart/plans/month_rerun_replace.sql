-- Route totals from the latest delivery of each month's own file.
WITH current_rows AS (
    SELECT * FROM (FROM trip_resends UNION ALL BY NAME FROM trips)
    QUALIFY delivered_at IS NOT DISTINCT FROM max(delivered_at) OVER (PARTITION BY source_file)
)
SELECT year(tpep_pickup_datetime)::INTEGER AS year, month(tpep_pickup_datetime)::INTEGER AS month,
       pulocationid, dolocationid, count(vendorid) AS trip_count,
       avg(trip_distance::DECIMAL(18, 2)) AS avg_distance,
       sum(total_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue, delivered_at
FROM current_rows
WHERE source_file = strftime(tpep_pickup_datetime, 'raw/%Y-%m.csv')
GROUP BY ALL
