-- The peak and mean number of rides under way in each hour of February 2025.
WITH rides AS (
    SELECT tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff
    FROM trips
    WHERE dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOURS
), february AS (
    SELECT unnest(range(TIMESTAMP '2025-02-01', TIMESTAMP '2025-03-01', INTERVAL 1 HOUR))
        AS hour_start
), levels AS (
    SELECT moment, sum(change) OVER (ORDER BY moment) AS under_way
    FROM (SELECT unnest([pickup, dropoff]) AS moment, unnest([1, -1]) AS change FROM rides
          UNION ALL SELECT hour_start, 0 FROM february)
), peaks AS (
    SELECT date_trunc('hour', moment) AS hour_start, max(under_way)::BIGINT AS peak_trips
    FROM levels
    GROUP BY ALL
), spent AS (
    SELECT hour_start,
           sum(date_diff('second', greatest(pickup, hour_start),
                         least(dropoff, hour_start + INTERVAL 1 HOUR))) AS ride_seconds
    FROM (SELECT *, unnest(range(date_trunc('hour', pickup), dropoff, INTERVAL 1 HOUR))
              AS hour_start
          FROM rides)
    GROUP BY hour_start
)
SELECT hour_start, peak_trips, coalesce(ride_seconds, 0) / 3600 AS mean_trips
FROM february JOIN peaks USING (hour_start) LEFT JOIN spent USING (hour_start)
