-- The four insights on January 2019 from its archived file and the archived zone file.
-- uses: sources/trip_records
-- uses: sources/zone_records
WITH january AS (
    SELECT tpep_pickup_datetime AS pickup, total_amount::DECIMAL(18, 2) AS revenue,
           origin.zone AS pu_zone, destination.borough AS do_borough
    FROM trip_records
    LEFT JOIN zone_records AS origin ON pulocationid = origin.locationid
    LEFT JOIN zone_records AS destination ON dolocationid = destination.locationid
    WHERE source_file = 'raw/2019-01.csv' AND status = 'accepted'
), busiest AS (
    SELECT pu_zone, count(*) FILTER (isodow(pickup) <= 5) AS weekday,
           count(*) FILTER (isodow(pickup) > 5) AS weekend
    FROM january
    GROUP BY pu_zone
    ORDER BY count(*) DESC, pu_zone NULLS LAST
    LIMIT 10
)
SELECT 'heatmap' AS insight, dayname(pickup) AS label, hour(pickup)::VARCHAR AS series,
       count(*)::DOUBLE AS value
FROM january GROUP BY 2, 3
UNION ALL (
    SELECT 'top_revenue', pu_zone, NULL, sum(revenue)::DOUBLE
    FROM january
    GROUP BY pu_zone
    ORDER BY sum(revenue) DESC NULLS LAST, pu_zone NULLS LAST
    LIMIT 10
)
UNION ALL
SELECT 'daily_borough', strftime(pickup, '%Y-%m-%d'), do_borough, count(*)
FROM january GROUP BY 2, 3
UNION ALL
SELECT 'day_type', pu_zone, unnest(['Weekday', 'Weekend']), unnest([weekday, weekend])
FROM busiest WHERE pu_zone IS NOT NULL
