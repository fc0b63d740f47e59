-- uses: operators/labelled_trips
WITH delays AS (
    SELECT year, month,
           CASE WHEN regexp_full_match(source_file, 'raw/\d{4}-\d\d\.csv')
                THEN date_diff('month', trip_date, try_strptime(source_file, 'raw/%Y-%m.csv'))
           END::INTEGER AS months_late,
           count(*) AS trip_count, sum(revenue)::DOUBLE AS total_revenue
    FROM labelled_trips
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(trip_count) OVER (PARTITION BY year, month ORDER BY months_late NULLS LAST)
           / sum(trip_count) OVER (PARTITION BY year, month) AS arrived_share
FROM delays
