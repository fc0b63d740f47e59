-- Share and rank of each destination borough per month and day type.
-- uses: operators/labelled_trips
SELECT year, month, is_weekend, do_borough, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER boroughs AS share,
       (rank() OVER (boroughs ORDER BY count(*) DESC))::INTEGER AS borough_rank
FROM labelled_trips
WHERE year IS NOT NULL
GROUP BY year, month, is_weekend, do_borough
WINDOW boroughs AS (PARTITION BY year, month, is_weekend)
