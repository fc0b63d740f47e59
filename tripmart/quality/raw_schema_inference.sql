-- The narrowest type that fits all values of each archived file's columns.
-- uses: sources/trip_fields
WITH cells AS (
    SELECT source_file, shape = 'record' AS in_record,
           generate_subscripts(names, 1)::INTEGER AS column_position,
           unnest(names) AS column_name, unnest(CASE WHEN in_record THEN fields END) AS text
    FROM trip_fields
    WHERE shape IN ('header', 'record')
)
SELECT source_file, column_position, column_name,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(text AS BIGINT)) FILTER (regexp_full_match(text, '-?[0-9]+'))
               THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(text, '-?([0-9]+\.?[0-9]*|\.[0-9]+)'))
               THEN 'double'
           WHEN count(try_strptime(text, '%Y-%m-%d %H:%M:%S')) FILTER (
                   regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND text >= '0001')
               THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(*) FILTER (in_record) - count(text) AS null_count, count(text) AS value_count
FROM cells
GROUP BY source_file, column_position, column_name
