-- Each location's runs of pickups with gaps of at most ten minutes.
WITH gaps AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup,
           pickup - lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) AS gap
    FROM trips
    WHERE pulocationid IS NOT NULL AND pickup IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 600 SECONDS)
              OVER (PARTITION BY pulocationid ORDER BY pickup) AS spell
    FROM gaps
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup,
       count(*) AS trip_count
FROM numbered
GROUP BY pulocationid, spell
