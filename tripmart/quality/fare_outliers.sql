-- The fares of February 2025 beyond the far fence of their mile band.
-- uses: operators/labelled_trips
WITH priced AS (
    SELECT *, floor(trip_distance)::BIGINT AS mile_band
    FROM labelled_trips
    WHERE year = 2025 AND month = 2 AND trip_distance > 0 AND fare > 0
), bands AS (
    SELECT mile_band, list(fare ORDER BY fare)[(count(*) + 3) // 4] AS q1,
           list(fare ORDER BY fare)[(3 * count(*) + 3) // 4] AS q3
    FROM priced
    GROUP BY mile_band
    HAVING count(*) >= 20
)
SELECT tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount, mile_band,
       (q3 + 3 * (q3 - q1))::DOUBLE AS fare_limit
FROM priced JOIN bands USING (mile_band)
WHERE fare > q3 + 3 * (q3 - q1)
