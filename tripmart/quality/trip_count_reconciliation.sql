-- Each month's trips, counted in every way that a job or report counts them.
-- uses: operators/labelled_trips
SELECT year, month, count(*) AS all_rows, count(vendorid) AS vendor_rows,
       count(tpep_pickup_datetime) AS timed_rows, count(*) FILTER (pu_listed) AS listed_rows,
       count(*) FILTER (pu_zone NOT IN ('', 'NA', 'N/A')) AS named_rows,
       count(*) FILTER (source_file = own_file) AS own_file_rows
FROM labelled_trips
GROUP BY year, month
