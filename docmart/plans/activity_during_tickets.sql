-- Sessions of each merged ticket's customer that overlap its open time.
WITH s AS ({{upsert_sessions}}), t AS (
  SELECT *, created_at AS a, CASE WHEN status IN ('open', 'pending') THEN TIMESTAMP '2024-02-01' ELSE updated_at END AS b
  FROM ({{_merged_tickets}})
)
SELECT t.ticket_id, any_value(t.issue_type) AS issue_type,
       CASE WHEN any_value(a <= b) THEN count(s.session_id) END AS sessions,
       CASE WHEN any_value(a <= b) THEN count(s.session_id) FILTER (list_contains(s.actions, 'purchase')) END AS purchase_sessions
FROM t LEFT JOIN s ON s.user_id = t.user_id AND s.start_time <= s.end_time AND s.start_time <= t.b AND s.end_time >= t.a
GROUP BY t.ticket_id
