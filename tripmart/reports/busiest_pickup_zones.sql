-- The ten listed pickup zones with most trips in February 2025.
-- uses: operators/labelled_trips
SELECT pu_zone AS pickup_zone, count(*) AS trip_count
FROM labelled_trips
WHERE year = 2025 AND month = 2 AND pu_listed
GROUP BY pu_zone
ORDER BY trip_count DESC, pickup_zone NULLS LAST
LIMIT 10
