-- Median and 90th percentile durations, and speed, per route and rush hour.
-- uses: operators/labelled_trips
SELECT pulocationid, dolocationid,
       is_weekend = 'Weekday' AND (hour BETWEEN 7 AND 9 OR hour BETWEEN 16 AND 19) AS rush_hour,
       count(*) AS trip_count,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds,
       list(seconds ORDER BY seconds)[(9 * count(*) + 9) // 10] AS p90_seconds,
       sum(miles)::DOUBLE / (sum(seconds) / 3600) AS avg_mph
FROM labelled_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND miles > 0
  AND seconds BETWEEN 60 AND 10800
GROUP BY 1, 2, 3
