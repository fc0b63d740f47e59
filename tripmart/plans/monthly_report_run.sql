-- The five reports of February 2025 from its archived file and the archived zone file.
-- uses: sources/trip_records
-- uses: plans/lookup_publish
WITH february AS (
    SELECT *, tpep_pickup_datetime AS pickup
    FROM trip_records
    WHERE source_file = 'raw/2025-02.csv' AND status = 'accepted'
)
SELECT 'total_trips_per_day' AS report, strftime(pickup, '%Y-%m-%d') AS label,
       count(*)::DOUBLE AS value
FROM february GROUP BY 2
UNION ALL
SELECT 'total_revenue_per_day', strftime(pickup, '%Y-%m-%d'),
       sum(total_amount::DECIMAL(18, 2))::DOUBLE
FROM february GROUP BY 2
UNION ALL
SELECT 'average_fare_by_payment', payment_type::VARCHAR, avg(fare_amount::DECIMAL(18, 2))
FROM february GROUP BY 2
UNION ALL
SELECT 'hourly_trip_distribution', hour(pickup)::VARCHAR, count(*)
FROM february GROUP BY 2
UNION ALL (
    SELECT 'busiest_locations', zone, count(*)
    FROM february JOIN lookup_publish ON pulocationid = locationid
    GROUP BY zone
    ORDER BY count(*) DESC, zone NULLS LAST
    LIMIT 10
)
