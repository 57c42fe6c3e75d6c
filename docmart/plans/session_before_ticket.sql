-- The latest earlier session of each merged ticket's user.
WITH s AS ({{upsert_sessions}}), t AS ({{_merged_tickets}}),
r AS (
  SELECT t.ticket_id, t.issue_type, s.session_id, s.pages_visited[-1] AS last_page,
         date_diff('microsecond', s.start_time, t.created_at)::DOUBLE / 60000000 AS minutes_before,
         row_number() OVER (PARTITION BY t.ticket_id ORDER BY s.start_time DESC NULLS LAST, s.session_id DESC) AS r
  FROM t LEFT JOIN s ON s.user_id = t.user_id AND s.start_time <= t.created_at
)
SELECT * EXCLUDE (r) FROM r WHERE r = 1
