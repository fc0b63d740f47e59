-- Rows and revenue per file and first fault.
-- uses: operators/labelled_trips
SELECT source_file,
       CASE WHEN tpep_pickup_datetime IS NULL THEN 'no_pickup'
            WHEN source_file <> own_file THEN 'other_month'
            WHEN seconds IS NULL OR seconds <= 0 OR seconds > 86400 THEN 'bad_duration'
            WHEN NOT (pu_listed AND do_listed) THEN 'unknown_location'
            WHEN miles IS NULL OR miles <= 0 THEN 'bad_distance'
            WHEN fare IS NULL OR revenue IS NULL OR fare < 0 OR revenue < 0 THEN 'bad_amount'
            ELSE 'valid' END AS verdict,
       count(*) AS row_count, sum(revenue)::DOUBLE AS total_revenue
FROM labelled_trips
GROUP BY ALL
