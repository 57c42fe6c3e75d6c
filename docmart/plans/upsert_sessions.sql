-- Merged user_sessions: start time and device flags from the first delivery by _seq, the other
-- columns from the last one.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY session_id ORDER BY _seq) AS first_rank,
         row_number() OVER (PARTITION BY session_id ORDER BY _seq DESC) AS last_rank
  FROM session_docs
  WHERE session_id IS NOT NULL
),
f AS (SELECT session_id, start_time, device FROM ranked WHERE first_rank = 1),
l AS (SELECT session_id, user_id, end_time, pages_visited, actions FROM ranked WHERE last_rank = 1)
SELECT f.session_id, l.user_id, f.start_time, l.end_time, l.pages_visited,
       coalesce(f.device = 'mobile', false) AS device_mobile,
       coalesce(f.device = 'desktop', false) AS device_desktop,
       coalesce(f.device = 'tablet', false) AS device_tablet,
       coalesce(f.device = 'other', false) AS device_other,
       l.actions
FROM f JOIN l USING (session_id)
