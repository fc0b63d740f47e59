-- The greatest excess of pickups over dropoffs per location and day of February 2025.
WITH ends AS (
    SELECT unnest([pulocationid, dolocationid]) AS locationid,
           unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment,
           unnest([1, -1]) AS taken
    FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND tpep_dropoff_datetime > tpep_pickup_datetime
), running AS (
    SELECT *, sum(taken) OVER (PARTITION BY locationid, moment::DATE ORDER BY moment) AS short
    FROM ends
    WHERE moment >= '2025-02-01' AND moment < '2025-03-01'
)
SELECT locationid, moment::DATE AS trip_date, count(*) FILTER (taken > 0) AS pickups,
       count(*) FILTER (taken < 0) AS dropoffs, greatest(max(short), 0)::BIGINT AS cars_needed
FROM running
GROUP BY ALL
