-- The wait from each dropoff of February 2025 to the next pickup at its location.
WITH arrivals AS (
    SELECT dolocationid AS locationid, tpep_dropoff_datetime AS dropoff
    FROM trips
    WHERE locationid IS NOT NULL AND dropoff >= '2025-02-01' AND dropoff < '2025-03-01'
), departures AS (
    SELECT DISTINCT pulocationid, tpep_pickup_datetime AS pickup FROM trips WHERE pickup IS NOT NULL
), waits AS (
    SELECT locationid, dropoff, date_diff('second', dropoff, pickup) AS wait
    FROM arrivals ASOF LEFT JOIN departures ON locationid = pulocationid AND dropoff < pickup
)
SELECT locationid, hour(dropoff)::INTEGER AS hour, count(*) AS dropoffs,
       count(*) FILTER (wait <= 3600) AS served,
       avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds
FROM waits
GROUP BY ALL
