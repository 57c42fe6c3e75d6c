-- Neighbouring page pairs of every merged session list, pairs with a NULL skipped.
WITH s AS ({{upsert_sessions}}),
p AS (SELECT pages_visited AS l FROM s WHERE len(pages_visited) > 1),
i AS (SELECT l, unnest(range(1, len(l))) AS i FROM p),
pairs AS (SELECT l[i] AS from_page, l[i + 1] AS to_page FROM i)
SELECT from_page, to_page, count(*) AS transitions
FROM pairs WHERE from_page IS NOT NULL AND to_page IS NOT NULL GROUP BY ALL
