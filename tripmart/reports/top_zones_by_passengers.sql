-- The ten pickup zones with most riders in January 2019, which has 23 weekdays.
-- uses: operators/labelled_trips
SELECT pu_zone,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
       coalesce(sum(passenger_count) FILTER (is_weekend = 'Weekday'), 0) / 23 AS per_weekday,
       coalesce(sum(passenger_count) FILTER (is_weekend = 'Weekend'), 0) / 8 AS per_weekend_day
FROM labelled_trips
WHERE year = 2019 AND month = 1
GROUP BY pu_zone
ORDER BY passengers DESC, pu_zone NULLS LAST
LIMIT 10
