-- Each pickup zone's revenue and rank in January and February 2025.
-- uses: operators/labelled_trips
WITH zones AS (
    SELECT pu_zone, coalesce(sum(revenue) FILTER (month = 1), 0) AS january,
           coalesce(sum(revenue) FILTER (month = 2), 0) AS february
    FROM labelled_trips
    WHERE year = 2025 AND month IN (1, 2)
    GROUP BY pu_zone
)
SELECT pu_zone, january::DOUBLE AS previous_revenue, february::DOUBLE AS revenue,
       (february - january)::DOUBLE AS revenue_delta,
       (rank() OVER (ORDER BY january DESC))::INTEGER AS previous_rank,
       (rank() OVER (ORDER BY february DESC))::INTEGER AS revenue_rank
FROM zones
