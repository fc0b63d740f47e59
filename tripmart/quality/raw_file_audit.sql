-- The lines of each archived file, counted by status.
-- uses: sources/trip_records
SELECT source_file, count(*) AS line_count,
       count(*) FILTER (status = 'blank') AS blank_lines,
       count(*) FILTER (status = 'header') AS header_lines,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'no_pickup') AS no_pickup,
       count(*) FILTER (status = 'other_month') AS other_month,
       count(*) FILTER (status = 'accepted') AS accepted
FROM trip_records
GROUP BY source_file
