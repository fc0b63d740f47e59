-- The archived zone file's last record for each location, placeholder texts kept.
WITH split AS (
    SELECT line_id, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM zone_csv_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){4}')
      AND line_text <> (SELECT arg_min(line_text, line_id)
                        FROM zone_csv_lines WHERE trim(line_text, ' ') <> '')
)
SELECT try_cast(fields[1] AS BIGINT) AS locationid,
       fields[2] AS borough, fields[3] AS zone, fields[4] AS service_zone
FROM split
WHERE regexp_full_match(fields[1], '-?[0-9]+') AND locationid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY line_id DESC) = 1
