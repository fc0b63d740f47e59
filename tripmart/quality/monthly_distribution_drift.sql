WITH dated AS (
    SELECT *, date_trunc('month', tpep_pickup_datetime) AS start
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
), compared AS (
    SELECT *, 1 AS is_now FROM dated WHERE start - INTERVAL 1 MONTH IN (SELECT start FROM dated)
    UNION ALL
    SELECT * REPLACE (start + INTERVAL 1 MONTH AS start), 0
    FROM dated
    WHERE start + INTERVAL 1 MONTH IN (SELECT start FROM dated)
), amounts AS (
    SELECT start, is_now, unnest(['fare_amount', 'trip_distance', 'duration']) AS feature,
           unnest([fare_amount, trip_distance,
                   date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)]) AS value
    FROM compared
), codes AS (
    SELECT start, is_now, unnest(['payment_type', 'pickup_hour', 'route']) AS feature,
           unnest([[payment_type], [hour(tpep_pickup_datetime)], [pulocationid, dolocationid]])
               AS value
    FROM compared
), cumulated AS (
    SELECT start, feature, count(value) FILTER (is_now = 1) OVER so_far AS now,
           count(value) FILTER (is_now = 0) OVER so_far AS before
    FROM amounts
    WINDOW so_far AS (PARTITION BY start, feature ORDER BY value)
), counted AS (
    SELECT start, feature, sum(is_now) AS now, sum(1 - is_now) AS before
    FROM codes
    GROUP BY start, feature, value
), shares AS (
    SELECT *, max(now) OVER whole AS value_count, max(before) OVER whole AS previous_count,
           true AS ordered
    FROM cumulated
    WINDOW whole AS (PARTITION BY start, feature)
    UNION ALL
    SELECT *, sum(now) OVER all_codes, sum(before) OVER all_codes, false
    FROM counted
    WINDOW all_codes AS (PARTITION BY start, feature)
), gaps AS (
    SELECT *, abs(now / nullif(value_count, 0) - before / nullif(previous_count, 0)) AS gap
    FROM shares
)
SELECT year(start)::INTEGER AS year, month(start)::INTEGER AS month, feature,
       value_count::BIGINT AS value_count, previous_count::BIGINT AS previous_count,
       CASE WHEN ordered THEN max(gap) ELSE sum(gap) / 2 END AS drift
FROM gaps
GROUP BY start, feature, value_count, previous_count, ordered
