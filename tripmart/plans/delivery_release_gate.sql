WITH RECURSIVE marked AS (
    SELECT *, source_file = strftime(tpep_pickup_datetime, 'raw/%Y-%m.csv') AS counts
    FROM (FROM trip_resends UNION ALL BY NAME FROM trips)
), deliveries AS (
    SELECT source_file, delivered_at, count(*) FILTER (counts) AS trip_count,
           coalesce(sum(total_amount::DECIMAL(18, 2)) FILTER (counts), 0)::DOUBLE AS revenue,
           row_number() OVER (PARTITION BY source_file ORDER BY delivered_at NULLS FIRST) AS number
    FROM marked
    GROUP BY source_file, delivered_at
), decided AS (
    SELECT DISTINCT source_file, 0::BIGINT AS number, 0::BIGINT AS previous_trips, false AS passes,
           0::BIGINT AS visible_trips, 0::DOUBLE AS visible_revenue
    FROM deliveries
    UNION ALL
    SELECT d.source_file, d.number, b.visible_trips,
           d.trip_count > 0 AND 10 * d.trip_count >= 9 * b.visible_trips AS passing,
           IF(passing, d.trip_count, b.visible_trips), IF(passing, d.revenue, b.visible_revenue)
    FROM decided AS b
    JOIN deliveries AS d ON d.source_file = b.source_file AND d.number = b.number + 1
)
SELECT source_file, delivered_at, trip_count, previous_trips,
       IF(passes, 'published', 'held') AS status, visible_trips, visible_revenue
FROM deliveries JOIN decided USING (source_file, number)
