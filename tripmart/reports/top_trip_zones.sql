-- The ten pickup zones with most trips in January 2019.
-- uses: reports/zone_total_trips
SELECT * FROM zone_total_trips
ORDER BY overall_total_trips DESC, pu_zone NULLS LAST
LIMIT 10
