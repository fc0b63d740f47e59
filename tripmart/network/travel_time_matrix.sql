-- The quickest chain of observed routes between any two locations.
-- uses: operators/labelled_trips
WITH RECURSIVE links AS (
    SELECT pulocationid, dolocationid, list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS took
    FROM labelled_trips
    WHERE pulocationid <> dolocationid AND seconds BETWEEN 60 AND 10800
    GROUP BY ALL
    HAVING count(*) >= 3
), chains AS (
    SELECT 1 AS step, true AS improved, pulocationid AS origin, dolocationid AS destination,
           [took, 1] AS cost
    FROM links
    UNION ALL
    SELECT max(step) + 1, min(cost)[2] > max(step), origin, destination, min(cost)
    FROM (
        SELECT step, origin, destination, cost FROM chains
        UNION ALL
        SELECT step, origin, dolocationid, [cost[1] + took, cost[2] + 1]
        FROM chains JOIN links ON destination = pulocationid
        WHERE improved AND origin <> dolocationid
    )
    WHERE (SELECT bool_or(improved) FROM chains)
    GROUP BY origin, destination
)
SELECT origin AS from_locationid, destination AS to_locationid, min(cost)[1] AS travel_seconds,
       min(cost)[2]::INTEGER AS legs
FROM chains
GROUP BY origin, destination
