-- All earning routes by revenue, with cumulative shares.
-- uses: operators/labelled_trips
SELECT pulocationid, dolocationid, sum(revenue)::DOUBLE AS total_revenue,
       row_number() OVER ranking AS route_rank,
       sum(sum(revenue)) OVER ranking / sum(sum(revenue)) OVER () AS cumulative_share
FROM labelled_trips
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY pulocationid, dolocationid
HAVING sum(revenue) > 0
WINDOW ranking AS (ORDER BY sum(revenue) DESC, pulocationid, dolocationid)
