-- Each pickup zone's three busiest hours per day type.
-- uses: operators/labelled_trips
SELECT pu_zone, is_weekend,
       (row_number() OVER (zone_days ORDER BY count(*) DESC, hour))::INTEGER AS hour_rank,
       hour, count(*) AS trip_count, count(*) / sum(count(*)) OVER zone_days AS share
FROM labelled_trips
WHERE year IS NOT NULL
GROUP BY pu_zone, is_weekend, hour
WINDOW zone_days AS (PARTITION BY pu_zone, is_weekend)
QUALIFY hour_rank <= 3
