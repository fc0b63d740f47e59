-- The location ids that trips use but the lookup lacks.
-- uses: operators/labelled_trips
SELECT role, locationid, count(*) AS trip_count, sum(revenue)::DOUBLE AS total_revenue,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM (
    SELECT *, 'pickup' AS role, pulocationid AS locationid FROM labelled_trips WHERE NOT pu_listed
    UNION ALL
    SELECT *, 'dropoff', dolocationid FROM labelled_trips WHERE NOT do_listed
)
GROUP BY role, locationid
