-- Merged support_tickets: user, issue type and creation time from the first delivery; status,
-- messages (as JSON text) and update time from the last.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ticket_id ORDER BY _seq) AS first_rank,
         row_number() OVER (PARTITION BY ticket_id ORDER BY _seq DESC) AS last_rank
  FROM ticket_docs
  WHERE ticket_id IS NOT NULL
),
f AS (SELECT ticket_id, user_id, issue_type, created_at FROM ranked WHERE first_rank = 1),
l AS (SELECT ticket_id, status, messages, updated_at FROM ranked WHERE last_rank = 1)
SELECT f.ticket_id, f.user_id, l.status, f.issue_type,
       CASE WHEN l.messages IS NULL THEN NULL ELSE to_json(l.messages)::VARCHAR END AS messages,
       f.created_at, l.updated_at
FROM f JOIN l USING (ticket_id)
