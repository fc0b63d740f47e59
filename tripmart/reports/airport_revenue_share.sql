-- Each airport's monthly pickups, dropoffs and share of revenue.
-- uses: operators/labelled_trips
WITH airports AS (
    SELECT year, month, locationid, zone,
           count(*) FILTER (pulocationid = locationid) AS pickups,
           count(*) FILTER (dolocationid = locationid) AS dropoffs,
           coalesce(sum(revenue) FILTER (pulocationid = locationid), 0)::DOUBLE AS pickup_revenue
    FROM labelled_trips JOIN zone_lookup ON locationid IN (pulocationid, dolocationid)
    WHERE service_zone = 'Airport'
    GROUP BY ALL
), monthly AS (
    SELECT year, month, sum(revenue)::DOUBLE AS all_revenue FROM labelled_trips GROUP BY ALL
)
SELECT airports.*, pickup_revenue / nullif(all_revenue, 0) AS revenue_share
FROM airports JOIN monthly USING (year, month)
