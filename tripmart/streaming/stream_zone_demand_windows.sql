-- Pickups and riders per location in hour-long windows that start every quarter of an hour.
SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS trip_count, coalesce(sum(passenger_count), 0)::BIGINT AS passengers
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, tpep_pickup_datetime)
              - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM trips
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
)
GROUP BY pulocationid, window_start
