-- The weekday by hour matrix of January 2019.
-- uses: operators/labelled_trips
SELECT day_of_week_order, day_of_week,
       nullif(count(*) FILTER (hour = 0), 0) AS hour_0,
       nullif(count(*) FILTER (hour = 1), 0) AS hour_1,
       nullif(count(*) FILTER (hour = 2), 0) AS hour_2,
       nullif(count(*) FILTER (hour = 3), 0) AS hour_3,
       nullif(count(*) FILTER (hour = 4), 0) AS hour_4,
       nullif(count(*) FILTER (hour = 5), 0) AS hour_5,
       nullif(count(*) FILTER (hour = 6), 0) AS hour_6,
       nullif(count(*) FILTER (hour = 7), 0) AS hour_7,
       nullif(count(*) FILTER (hour = 8), 0) AS hour_8,
       nullif(count(*) FILTER (hour = 9), 0) AS hour_9,
       nullif(count(*) FILTER (hour = 10), 0) AS hour_10,
       nullif(count(*) FILTER (hour = 11), 0) AS hour_11,
       nullif(count(*) FILTER (hour = 12), 0) AS hour_12,
       nullif(count(*) FILTER (hour = 13), 0) AS hour_13,
       nullif(count(*) FILTER (hour = 14), 0) AS hour_14,
       nullif(count(*) FILTER (hour = 15), 0) AS hour_15,
       nullif(count(*) FILTER (hour = 16), 0) AS hour_16,
       nullif(count(*) FILTER (hour = 17), 0) AS hour_17,
       nullif(count(*) FILTER (hour = 18), 0) AS hour_18,
       nullif(count(*) FILTER (hour = 19), 0) AS hour_19,
       nullif(count(*) FILTER (hour = 20), 0) AS hour_20,
       nullif(count(*) FILTER (hour = 21), 0) AS hour_21,
       nullif(count(*) FILTER (hour = 22), 0) AS hour_22,
       nullif(count(*) FILTER (hour = 23), 0) AS hour_23
FROM labelled_trips
WHERE year = 2019 AND month = 1
GROUP BY day_of_week_order, day_of_week
ORDER BY day_of_week_order
