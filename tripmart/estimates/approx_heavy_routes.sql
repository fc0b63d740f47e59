-- The twenty busiest combinations of route and hour of the week.
-- uses: operators/labelled_trips
WITH slots AS (
    SELECT pulocationid, dolocationid, (day_of_week_order - 1) * 24 + hour AS week_hour,
           count(*) AS estimated_trips
    FROM labelled_trips
    WHERE year IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY estimated_trips DESC, pulocationid, dolocationid,
                                    week_hour))::INTEGER AS slot_rank, *
FROM slots
QUALIFY slot_rank <= 20
