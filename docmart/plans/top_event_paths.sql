-- The twenty paths merged events mention most: a JSON string's text or an object's string 'path'.
WITH e AS ({{upsert_events}}),
p AS (
  SELECT CASE WHEN json_type(details) = 'VARCHAR' THEN details ->> '$'
              WHEN json_type(details) = 'OBJECT' AND json_type(details, '$.path') = 'VARCHAR' THEN details ->> '$.path'
         END AS path
  FROM e
),
c AS (SELECT path, count(*) AS events FROM p WHERE path IS NOT NULL GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY events DESC, path) AS rank, path, events FROM c)
SELECT rank::INTEGER AS rank, path, events FROM r WHERE rank <= 20
