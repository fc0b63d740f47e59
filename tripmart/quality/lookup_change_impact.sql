-- The locations that the archived zone file changes, with the trips that use them.
-- uses: sources/zone_records
WITH changes AS (
    SELECT coalesce(was.locationid, now.locationid) AS locationid,
           CASE WHEN was.locationid IS NULL THEN 'added'
                WHEN now.locationid IS NULL THEN 'removed'
                WHEN was.borough IS DISTINCT FROM now.borough
                  OR was.zone IS DISTINCT FROM now.zone
                  OR was.service_zone IS DISTINCT FROM now.service_zone THEN 'changed'
           END AS change_type,
           was.zone AS old_zone, now.zone AS new_zone
    FROM zone_lookup AS was FULL JOIN zone_records AS now ON was.locationid = now.locationid
)
SELECT *, (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS pickups,
       (SELECT count(*) FROM trips WHERE dolocationid = locationid) AS dropoffs
FROM changes
WHERE change_type IS NOT NULL
