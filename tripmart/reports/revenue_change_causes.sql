-- uses: operators/labelled_trips
WITH routes AS (
    SELECT pu_borough, pulocationid, dolocationid,
           count(*) FILTER (month = 1) AS january_trips,
           count(*) FILTER (month = 2) AS february_trips,
           sum(IF(month = 1, revenue * 100, 0))::BIGINT AS january,
           sum(IF(month = 2, revenue * 100, 0))::BIGINT AS february
    FROM labelled_trips
    WHERE year = 2025 AND month IN (1, 2) AND revenue IS NOT NULL
    GROUP BY ALL
), boroughs AS (
    SELECT pu_borough, sum(january) AS earlier, sum(february) AS later,
           IF(sum(january_trips) = 0, sum(february),
              floor(sum(january) / sum(january_trips) * sum(february_trips) + 0.5)) AS same_mix,
           sum(IF(january_trips = 0, february,
                  floor(january / january_trips * february_trips + 0.5))) AS same_prices
    FROM routes
    GROUP BY ALL
)
SELECT pu_borough, earlier / 100 AS previous_revenue, later / 100 AS revenue,
       (same_mix - earlier) / 100 AS volume_effect,
       (same_prices - same_mix) / 100 AS mix_effect,
       (later - same_prices) / 100 AS price_effect
FROM boroughs
