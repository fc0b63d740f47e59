-- Weekday and weekend trips of the ten busiest pickup zones of January 2019.
-- uses: operators/labelled_trips
SELECT pu_zone,
       count(*) FILTER (is_weekend = 'Weekday') AS weekday,
       count(*) FILTER (is_weekend = 'Weekend') AS weekend,
       count(*) AS overall_total_trips
FROM labelled_trips
WHERE year = 2019 AND month = 1
GROUP BY pu_zone
ORDER BY overall_total_trips DESC, pu_zone NULLS LAST
LIMIT 10
