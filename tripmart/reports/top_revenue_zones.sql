-- The ten pickup zones with most revenue in January 2019.
-- uses: operators/labelled_trips
SELECT pu_zone, sum(revenue)::DOUBLE AS total_revenue
FROM labelled_trips
WHERE year = 2019 AND month = 1
GROUP BY pu_zone
ORDER BY total_revenue DESC NULLS LAST, pu_zone NULLS LAST
LIMIT 10
