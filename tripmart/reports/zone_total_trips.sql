-- Each pickup zone's trips in January 2019.
-- uses: operators/labelled_trips
SELECT pu_zone, count(*) AS overall_total_trips
FROM labelled_trips
WHERE year = 2019 AND month = 1
GROUP BY pu_zone
