-- Each pickup zone's share of weekend night trips, relative to the city's.
-- uses: operators/labelled_trips
WITH zones AS (
    SELECT pu_zone, count(*) AS trip_count,
           count(*) FILTER (day_of_week IN ('Friday', 'Saturday') AND hour >= 22
                            OR day_of_week IN ('Saturday', 'Sunday') AND hour < 4) AS night_trips
    FROM labelled_trips
    WHERE year IS NOT NULL
    GROUP BY pu_zone
)
SELECT *, night_trips / trip_count AS night_share,
       night_share / (nullif(sum(night_trips) OVER (), 0) / sum(trip_count) OVER ()) AS lift
FROM zones
