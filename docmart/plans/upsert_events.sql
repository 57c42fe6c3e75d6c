-- Merged event_logs: event_type from the first delivery, timestamp and normalized details from the
-- last. A JSON string whose stripped text is one bracketed JSON value becomes that value.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY event_id ORDER BY _seq) AS first_rank,
         row_number() OVER (PARTITION BY event_id ORDER BY _seq DESC) AS last_rank
  FROM event_docs
  WHERE event_id IS NOT NULL
),
f AS (SELECT event_id, event_type FROM ranked WHERE first_rank = 1),
l AS (
  SELECT event_id, "timestamp", details,
         CASE WHEN json_type(details) = 'VARCHAR' THEN details ->> '$' END AS s
  FROM ranked WHERE last_rank = 1
),
n AS (
  SELECT *, regexp_replace(s, '^\s+|\s+$', '', 'g') AS stripped FROM l
)
SELECT f.event_id, n."timestamp", f.event_type,
       CASE
         WHEN n.details IS NULL THEN NULL
         WHEN json_type(n.details) = 'NULL' THEN NULL
         WHEN n.s IS NOT NULL THEN
           CASE WHEN regexp_matches(n.stripped, '^(\{.*\}|\[.*\])$', 's') AND json_valid(n.stripped)
                THEN json(n.stripped)::VARCHAR
                ELSE to_json(n.s)::VARCHAR END
         ELSE json(n.details)::VARCHAR
       END AS details
FROM f JOIN n USING (event_id)
