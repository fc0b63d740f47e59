-- Each pickup zone's trips per day type in January 2019, beside its total.
-- uses: operators/labelled_trips
SELECT pu_zone, is_weekend, count(*) AS total_trips,
       (sum(count(*)) OVER (PARTITION BY pu_zone))::BIGINT AS overall_total_trips
FROM labelled_trips
WHERE year = 2019 AND month = 1
GROUP BY pu_zone, is_weekend
