-- Trips per destination service zone on every day of January 2019.
-- uses: operators/labelled_trips
WITH january AS (
    SELECT do_service_zone, trip_date, 1 AS trips
    FROM labelled_trips
    WHERE year = 2019 AND month = 1
), every_day AS (
    SELECT do_service_zone, DATE '2019-01-01' + unnest(range(31))::INTEGER, 0
    FROM (SELECT DISTINCT do_service_zone FROM january)
), daily AS (
    SELECT do_service_zone, trip_date, sum(trips)::BIGINT AS trip_count
    FROM (FROM january UNION ALL FROM every_day)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN day(trip_date) >= 7 THEN avg(trip_count) OVER (days ROWS 6 PRECEDING) END
           AS week_mean,
       (sum(trip_count) OVER days)::BIGINT AS month_to_date
FROM daily
WINDOW days AS (PARTITION BY do_service_zone ORDER BY trip_date)
