-- First customer message and first later support reply per merged ticket.
WITH t AS ({{_merged_tickets}}),
m AS (SELECT ticket_id, unnest(messages) AS m, unnest(range(1, len(messages) + 1)) AS pos FROM t),
p AS (
  SELECT ticket_id, pos, m.sender AS sender,
         CASE WHEN regexp_matches(m."timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
              THEN try_cast(m."timestamp" AS TIMESTAMP) END AS sent_at
  FROM m
),
fu AS (SELECT ticket_id, min(pos) AS upos FROM p WHERE sender = 'user' GROUP BY 1),
fs AS (SELECT p.ticket_id, min(p.pos) AS spos FROM p JOIN fu USING (ticket_id) WHERE p.sender = 'support' AND p.pos > fu.upos GROUP BY 1),
r AS (
  SELECT t.ticket_id, t.issue_type,
         (SELECT sent_at FROM p WHERE p.ticket_id = t.ticket_id AND p.pos = fu.upos) AS first_user_at,
         (SELECT sent_at FROM p WHERE p.ticket_id = t.ticket_id AND p.pos = fs.spos) AS first_support_at
  FROM t LEFT JOIN fu USING (ticket_id) LEFT JOIN fs USING (ticket_id)
)
SELECT ticket_id, issue_type, first_user_at, first_support_at,
       date_diff('microsecond', first_user_at, first_support_at)::DOUBLE / 60000000 AS response_minutes
FROM r
