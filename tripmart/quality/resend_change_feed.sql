-- The rides whose rows differ between a file's first delivery and its latest.
WITH latest AS (
    SELECT * EXCLUDE (delivered_at)
    FROM trip_resends
    QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY source_file)
), sides AS (
    SELECT *, false AS is_new FROM trips WHERE source_file IN (SELECT source_file FROM latest)
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM latest
), described AS (
    SELECT *, coalesce(total_amount, 0)::DECIMAL(18, 2) AS revenue,
           struct_pack(passenger_count, trip_distance, rate_code, store_and_fwd_flag, payment_type,
                       fare_amount, extra, tip_amount, tolls_amount, total_amount) AS details
    FROM sides
)
SELECT source_file, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid,
       dolocationid,
       CASE WHEN bool_and(is_new) THEN 'insert' WHEN bool_or(is_new) THEN 'update' ELSE 'delete' END
           AS change_type,
       count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
       sum(CASE WHEN is_new THEN revenue ELSE -revenue END)::DOUBLE AS revenue_delta
FROM described
GROUP BY 1, 2, 3, 4, 5, 6
HAVING list(details ORDER BY details) FILTER (is_new)
    IS DISTINCT FROM list(details ORDER BY details) FILTER (NOT is_new)
