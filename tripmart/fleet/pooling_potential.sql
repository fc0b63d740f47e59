-- The rides of February 2025 that start within five minutes of another on the same route.
WITH rides AS (
    SELECT DISTINCT vendorid, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime,
           pulocationid, dolocationid
    FROM trips
    WHERE pickup >= '2025-02-01' AND pickup < '2025-03-01' AND total_amount > 0
      AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
), counted AS (
    SELECT pulocationid,
           count(*) OVER (PARTITION BY pulocationid, dolocationid ORDER BY pickup
                          RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING
                                    AND INTERVAL 300 SECONDS FOLLOWING) - 1 AS partners
    FROM rides
)
SELECT pulocationid, count(*) AS rides, count(*) FILTER (partners > 0) AS poolable_rides,
       (sum(partners) // 2)::BIGINT AS partner_pairs
FROM counted
GROUP BY pulocationid
