-- The hundred location hours of early 2025 that most exceeded the four weeks before.
WITH hourly AS (
    SELECT pulocationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
           count(*) AS trip_count
    FROM trips
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    GROUP BY ALL
), expected AS (
    SELECT pulocationid, hour_start + to_days(days_later) AS hour_start,
           sum(trip_count) / 4 AS usual
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS days_later FROM hourly)
    GROUP BY 1, 2
)
SELECT pulocationid, hour_start, trip_count, coalesce(usual, 0) AS baseline,
       trip_count - baseline AS excess
FROM hourly LEFT JOIN expected USING (pulocationid, hour_start)
WHERE hour_start >= '2025-01-01' AND hour_start < '2025-04-01' AND trip_count >= 3 * baseline
ORDER BY excess DESC, hour_start, pulocationid
LIMIT 100
