-- Visits: per user, a session joins the current visit when it starts at most 30 minutes after the
-- largest end so far.
WITH s AS ({{upsert_sessions}}),
v AS (
  SELECT user_id, session_id, start_time, end_time FROM s
  WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL AND end_time >= start_time
),
p AS (
  SELECT *, max(end_time) OVER (PARTITION BY user_id ORDER BY start_time, session_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM v
),
f AS (SELECT *, CASE WHEN prev_end IS NULL OR start_time > prev_end + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens FROM p),
g AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY start_time, session_id ROWS UNBOUNDED PRECEDING) AS visit_no FROM f)
SELECT user_id, min(start_time) AS visit_start, max(end_time) AS visit_end, count(*)::INTEGER AS sessions
FROM g GROUP BY user_id, visit_no
