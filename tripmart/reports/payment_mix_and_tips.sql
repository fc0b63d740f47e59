-- Payment shares and tip rates per pickup borough in February 2025.
-- uses: operators/labelled_trips
SELECT pu_borough, payment_type, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pu_borough) AS trip_share,
       sum(tip_amount::DECIMAL(18, 2)) FILTER (fare > 0 AND tip_amount >= 0)
           / sum(fare) FILTER (fare > 0 AND tip_amount >= 0) AS tip_rate
FROM labelled_trips
WHERE year = 2025 AND month = 2
GROUP BY pu_borough, payment_type
