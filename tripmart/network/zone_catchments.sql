-- The locations that chains of main destinations connect, airports aside.
-- uses: operators/labelled_trips
WITH RECURSIVE routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trip_count
    FROM labelled_trips
    WHERE pulocationid <> dolocationid AND pu_service_zone IS DISTINCT FROM 'Airport'
      AND do_service_zone IS DISTINCT FROM 'Airport'
    GROUP BY ALL
), favourites AS (
    SELECT pulocationid AS locationid, dolocationid AS main_destination
    FROM routes
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY trip_count DESC, dolocationid) = 1
), links AS (
    SELECT unnest([locationid, main_destination]) AS one,
           unnest([main_destination, locationid]) AS other
    FROM favourites
), reached AS (
    SELECT locationid, locationid AS member
    FROM (SELECT DISTINCT unnest([pulocationid, dolocationid]) AS locationid FROM routes)
    UNION
    SELECT locationid, other FROM reached JOIN links ON member = one
)
SELECT locationid, main_destination, min(member) AS catchment_id, count(*) AS catchment_size
FROM reached LEFT JOIN favourites USING (locationid)
GROUP BY ALL
