-- Each month's ten busiest listed pickup zones.
-- uses: operators/labelled_trips
SELECT year, month,
       (row_number() OVER (PARTITION BY year, month
                           ORDER BY count(*) DESC, pu_zone NULLS LAST))::INTEGER AS zone_rank,
       pu_zone AS pickup_zone, count(*) AS trip_count
FROM labelled_trips
WHERE year IS NOT NULL AND pu_listed
GROUP BY year, month, pu_zone
QUALIFY zone_rank <= 10
