-- Per referring page (the string 'ref' member of an object in merged event details): events,
-- distinct landing paths, and the most common landing path (ties by path text) with its count.
WITH e AS ({{upsert_events}}),
p AS (
  SELECT CASE WHEN json_type(details) = 'OBJECT' AND json_type(details, '$.ref') = 'VARCHAR' THEN details ->> '$.ref' END AS referrer,
         CASE WHEN json_type(details) = 'VARCHAR' THEN details ->> '$'
              WHEN json_type(details) = 'OBJECT' AND json_type(details, '$.path') = 'VARCHAR' THEN details ->> '$.path'
         END AS path
  FROM e
),
pairs AS (SELECT referrer, path, count(*) AS n FROM p WHERE referrer IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT referrer, path, n,
         row_number() OVER (PARTITION BY referrer ORDER BY (path IS NULL), n DESC, path) AS r
  FROM pairs
)
SELECT referrer, sum(n)::BIGINT AS events, count(path)::BIGINT AS landing_pages,
       max(CASE WHEN r = 1 AND path IS NOT NULL THEN path END) AS top_landing_page,
       max(CASE WHEN r = 1 AND path IS NOT NULL THEN n END)::BIGINT AS top_landing_events
FROM ranked GROUP BY referrer
