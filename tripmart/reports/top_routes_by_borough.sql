-- The five busiest routes out of each borough in every month.
-- uses: operators/labelled_trips
SELECT year, month, pu_borough,
       (row_number() OVER (PARTITION BY year, month, pu_borough
                           ORDER BY count(*) DESC, pulocationid, dolocationid))::INTEGER
           AS route_rank,
       pulocationid, dolocationid, pu_zone, do_zone, count(*) AS trip_count,
       sum(revenue)::DOUBLE AS total_revenue
FROM labelled_trips
WHERE year IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY year, month, pu_borough, pulocationid, dolocationid, pu_zone, do_zone
QUALIFY route_rank <= 5
