-- For each requested run, its file and the rows that it loads and leaves out.
-- uses: operators/labelled_trips
WITH files AS (
    SELECT source_file AS file, count(*) AS all_rows,
           count(*) FILTER (source_file = own_file) AS own_rows
    FROM labelled_trips
    GROUP BY source_file
)
SELECT run_id, year(run_date)::INTEGER AS year, month(run_date)::INTEGER AS month,
       strftime(run_date, 'raw/%Y-%m.csv') AS source_file,
       CASE WHEN file IS NULL THEN 'missing' ELSE 'loaded' END AS status,
       coalesce(own_rows, 0) AS trips_loaded, coalesce(all_rows - own_rows, 0) AS rows_left_out
FROM run_requests LEFT JOIN files ON file = strftime(run_date, 'raw/%Y-%m.csv')
