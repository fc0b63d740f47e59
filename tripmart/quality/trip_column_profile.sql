-- The profile of each file's seven measures.
SELECT source_file, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
       count(DISTINCT value) AS distinct_count, min(value) AS min_value, max(value) AS max_value,
       avg(value::DECIMAL(18, 2)) AS mean_value
FROM (SELECT * REPLACE (passenger_count::DOUBLE AS passenger_count) FROM trips)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    passenger_count, trip_distance, fare_amount, extra, tip_amount, tolls_amount, total_amount
))
GROUP BY source_file, column_name
