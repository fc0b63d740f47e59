-- Every archived trip line with its status and its typed core columns.
-- uses: sources/trip_fields
WITH texts AS (
    SELECT source_file, shape,
           fields[list_position(lowered, 'vendorid')] AS vendor,
           fields[list_position(lowered, 'tpep_pickup_datetime')] AS pickup,
           fields[list_position(lowered, 'tpep_dropoff_datetime')] AS dropoff,
           fields[list_position(lowered, 'passenger_count')] AS riders,
           fields[list_position(lowered, 'trip_distance')] AS miles,
           fields[list_position(lowered, 'pulocationid')] AS origin,
           fields[list_position(lowered, 'dolocationid')] AS destination,
           fields[list_position(lowered, 'payment_type')] AS payment,
           fields[list_position(lowered, 'fare_amount')] AS fare,
           fields[list_position(lowered, 'total_amount')] AS total
    FROM (SELECT *, [lower(name) FOR name IN names] AS lowered FROM trip_fields)
), typed AS (
    SELECT *,
           try_cast(vendor AS BIGINT) AS vendorid,
           try_strptime(pickup, '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
           try_strptime(dropoff, '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
           try_cast(riders AS INTEGER) AS passenger_count,
           try_cast(miles AS DOUBLE) AS trip_distance,
           try_cast(origin AS BIGINT) AS pulocationid,
           try_cast(destination AS BIGINT) AS dolocationid,
           try_cast(payment AS INTEGER) AS payment_type,
           try_cast(fare AS DOUBLE) AS fare_amount,
           try_cast(total AS DOUBLE) AS total_amount
    FROM texts
), checked AS (
    SELECT *,
           list_count([vendor, riders, origin, destination, payment, miles, fare, total,
                       pickup, dropoff]) AS given,
           len([x FOR x IN [vendor, riders, origin, destination, payment]
                IF regexp_full_match(x, '-?[0-9]+')])
           + len([x FOR x IN [miles, fare, total]
                  IF regexp_full_match(x, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')])
           + len([x FOR x IN [pickup, dropoff]
                  IF regexp_full_match(x, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND x >= '0001'])
               AS well_written,
           list_count([vendorid, passenger_count, pulocationid, dolocationid, payment_type])
           + len([x FOR x IN [trip_distance, fare_amount, total_amount] IF isfinite(x)])
           + list_count([tpep_pickup_datetime, tpep_dropoff_datetime]) AS fitting
    FROM typed
)
SELECT source_file,
       CASE WHEN shape <> 'record' THEN shape
            WHEN well_written < given OR fitting < given THEN 'malformed'
            WHEN pickup IS NULL THEN 'no_pickup'
            WHEN source_file = 'raw/' || pickup[1:7] || '.csv' THEN 'accepted'
            ELSE 'other_month' END AS status,
       vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pulocationid, dolocationid, payment_type, fare_amount, total_amount
FROM checked
