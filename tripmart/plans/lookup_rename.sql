-- The zone file's records as the insight job reads them.
-- uses: sources/zone_records
SELECT locationid, borough, zone, service_zone FROM zone_records
