-- uses: operators/labelled_trips
WITH numbered AS (
    SELECT year, month, coalesce(revenue, 0) AS amount,
           row_number() OVER (
               PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
                            trip_distance, pulocationid, dolocationid, payment_type, fare_amount,
                            total_amount
           ) > 1 AS repeated
    FROM labelled_trips
    WHERE year IS NOT NULL
)
SELECT year, month,
       count(*) FILTER (repeated) AS repeated_rows,
       sum(amount)::DOUBLE AS reported_revenue,
       sum(IF(repeated, amount, 0))::DOUBLE AS repeated_revenue,
       sum(IF(NOT repeated AND amount > 0, amount, 0))::DOUBLE AS charges,
       sum(IF(NOT repeated AND amount < 0, -amount, 0))::DOUBLE AS refunds,
       sum(IF(repeated, 0, amount))::DOUBLE AS net_revenue
FROM numbered
GROUP BY ALL
