-- The zone file's records as published, placeholder texts being null.
-- uses: sources/zone_records
SELECT locationid,
       CASE WHEN borough NOT IN ('NA', 'N/A') THEN borough END AS borough,
       CASE WHEN zone NOT IN ('NA', 'N/A') THEN zone END AS zone,
       CASE WHEN service_zone NOT IN ('NA', 'N/A') THEN service_zone END AS service_zone
FROM zone_records
