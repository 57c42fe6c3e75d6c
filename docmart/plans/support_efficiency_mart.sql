-- Support mart over the merged tickets, ages measured at 2024-02-01 00:00:00 UTC.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY ticket_id ORDER BY _seq) AS first_rank,
         row_number() OVER (PARTITION BY ticket_id ORDER BY _seq DESC) AS last_rank
  FROM ticket_docs WHERE ticket_id IS NOT NULL
),
f AS (SELECT ticket_id, user_id, issue_type, created_at FROM ranked WHERE first_rank = 1),
l AS (SELECT ticket_id, status, updated_at FROM ranked WHERE last_rank = 1),
t AS (
  SELECT f.ticket_id, f.user_id, f.issue_type, l.status, f.created_at, l.updated_at,
         date_diff('microsecond', f.created_at, l.updated_at)::HUGEINT AS us,
         date_diff('microsecond', f.created_at, TIMESTAMPTZ '2024-02-01 00:00:00+00')::HUGEINT AS age
  FROM f JOIN l USING (ticket_id)
)
SELECT ticket_id, user_id, issue_type, status,
       ((CASE WHEN us < 0 THEN -((-us * 2 + 36000000) // 72000000) ELSE (us * 2 + 36000000) // 72000000 END)::DECIMAL(18,0) / 100)::DECIMAL(10,2)
         AS resolution_time_hours,
       status IN ('open', 'pending') AS is_open,
       (CASE WHEN age < 0 THEN -((-age) // 86400000000) ELSE age // 86400000000 END)::INTEGER AS days_created
FROM t
