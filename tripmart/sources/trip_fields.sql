-- Every archived trip line with its file's header, split into fields if its quoting is sound.
WITH split AS (
    SELECT *,
           coalesce(trim(line_text, ' '), '') = '' AS blank,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                           ELSE field END, '')
               FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM trip_csv_lines
), headers AS (
    SELECT source_file, line_text AS header, fields AS names
    FROM split
    WHERE NOT blank
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY line_id) = 1
)
SELECT source_file, fields, names,
       CASE WHEN blank THEN 'blank'
            WHEN line_text = header THEN 'header'
            WHEN len(fields) = len(names) THEN 'record'
            ELSE 'malformed' END AS shape
FROM split LEFT JOIN headers USING (source_file)
