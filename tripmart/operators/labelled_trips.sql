-- Every trip with its zone texts, its calendar fields and its amounts as exact decimals.
SELECT trips.*,
       origin.locationid IS NOT NULL AS pu_listed,
       origin.borough AS pu_borough, origin.zone AS pu_zone,
       origin.service_zone AS pu_service_zone,
       destination.locationid IS NOT NULL AS do_listed,
       destination.borough AS do_borough, destination.zone AS do_zone,
       destination.service_zone AS do_service_zone,
       year(tpep_pickup_datetime)::INTEGER AS year,
       month(tpep_pickup_datetime)::INTEGER AS month,
       tpep_pickup_datetime::DATE AS trip_date,
       strftime(tpep_pickup_datetime, '%Y-%m-%d') AS daily_date,
       hour(tpep_pickup_datetime)::INTEGER AS hour,
       dayname(tpep_pickup_datetime) AS day_of_week,
       isodow(tpep_pickup_datetime)::INTEGER AS day_of_week_order,
       CASE WHEN isodow(tpep_pickup_datetime) > 5 THEN 'Weekend' ELSE 'Weekday' END AS is_weekend,
       strftime(tpep_pickup_datetime, 'raw/%Y-%m.csv') AS own_file,
       date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS seconds,
       trip_distance::DECIMAL(18, 2) AS miles,
       fare_amount::DECIMAL(18, 2) AS fare,
       total_amount::DECIMAL(18, 2) AS revenue
FROM trips
LEFT JOIN zone_lookup AS origin ON pulocationid = origin.locationid
LEFT JOIN zone_lookup AS destination ON dolocationid = destination.locationid
