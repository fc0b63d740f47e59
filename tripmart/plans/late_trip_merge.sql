-- Route totals over the rows of each month's own file and of later files.
-- uses: operators/labelled_trips
SELECT year, month, pulocationid, dolocationid, count(vendorid) AS trip_count,
       avg(miles) AS avg_distance, sum(revenue)::DOUBLE AS total_revenue,
       count(*) FILTER (source_file > own_file) AS late_rows,
       CASE late_rows WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END
           AS merge_action
FROM labelled_trips
WHERE source_file >= own_file
GROUP BY year, month, pulocationid, dolocationid
