-- Pickups and dropoffs per location and hour of February 2025, with the day's running balance.
WITH ends AS (
    SELECT pulocationid AS locationid, tpep_pickup_datetime AS moment, -1 AS cars FROM trips
    UNION ALL
    SELECT dolocationid, tpep_dropoff_datetime, 1 FROM trips
), hourly AS (
    SELECT locationid, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (cars < 0) AS pickups, count(*) FILTER (cars > 0) AS dropoffs,
           sum(cars)::BIGINT AS net_inflow
    FROM ends
    WHERE locationid IS NOT NULL AND moment >= '2025-02-01' AND moment < '2025-03-01'
    GROUP BY ALL
)
SELECT *, (sum(net_inflow) OVER (PARTITION BY locationid, hour_start::DATE
                                 ORDER BY hour_start))::BIGINT AS day_balance
FROM hourly
