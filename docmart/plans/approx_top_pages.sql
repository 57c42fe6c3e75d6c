-- The twenty most visited non-NULL pages, exact counts, ties by page text.
WITH s AS ({{upsert_sessions}}),
c AS (
  SELECT page, count(*) AS approx_visits
  FROM (SELECT unnest(pages_visited) AS page FROM s) WHERE page IS NOT NULL GROUP BY 1
)
SELECT page, approx_visits FROM c ORDER BY approx_visits DESC, page LIMIT 20
