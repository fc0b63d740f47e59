-- Trips and revenue between boroughs in February 2025.
-- uses: operators/labelled_trips
WITH flows AS (
    SELECT pu_borough, do_borough, count(*) AS trip_count, sum(revenue)::DOUBLE AS total_revenue,
           count(*) / sum(count(*)) OVER (PARTITION BY pu_borough) AS origin_share
    FROM labelled_trips
    WHERE year = 2025 AND month = 2
    GROUP BY pu_borough, do_borough
)
SELECT there.*, coalesce(back.trip_count, 0) AS reverse_trips
FROM flows AS there
LEFT JOIN flows AS back
    ON back.pu_borough IS NOT DISTINCT FROM there.do_borough
   AND back.do_borough IS NOT DISTINCT FROM there.pu_borough
