-- Refunds and charges per ride and amount, for the rides that have a refund.
WITH rides AS (
    SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
           abs(total_amount) AS amount, count(*) FILTER (total_amount < 0) AS refunds,
           count(*) FILTER (total_amount > 0) AS charges
    FROM trips
    GROUP BY ALL
)
SELECT *, least(refunds, charges) AS "matched",
       (amount::DECIMAL(18, 2) * greatest(refunds - charges, 0))::DOUBLE AS excess_amount
FROM rides
WHERE refunds > 0
