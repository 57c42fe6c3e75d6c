-- Fields each later delivery of a session changed relative to the delivery before it.
WITH d AS (SELECT DISTINCT * FROM session_docs WHERE session_id IS NOT NULL),
p AS (
  SELECT session_id, _seq,
         user_id, lag(user_id) OVER w AS p_user_id,
         start_time, lag(start_time) OVER w AS p_start_time,
         end_time, lag(end_time) OVER w AS p_end_time,
         pages_visited, lag(pages_visited) OVER w AS p_pages_visited,
         device, lag(device) OVER w AS p_device,
         actions, lag(actions) OVER w AS p_actions,
         row_number() OVER w AS n
  FROM d WINDOW w AS (PARTITION BY session_id ORDER BY _seq)
)
SELECT session_id, _seq, 'user_id' AS column_name FROM p WHERE n > 1 AND user_id IS DISTINCT FROM p_user_id
UNION ALL SELECT session_id, _seq, 'start_time' FROM p WHERE n > 1 AND start_time IS DISTINCT FROM p_start_time
UNION ALL SELECT session_id, _seq, 'end_time' FROM p WHERE n > 1 AND end_time IS DISTINCT FROM p_end_time
UNION ALL SELECT session_id, _seq, 'pages_visited' FROM p WHERE n > 1 AND pages_visited IS DISTINCT FROM p_pages_visited
UNION ALL SELECT session_id, _seq, 'device' FROM p WHERE n > 1 AND device IS DISTINCT FROM p_device
UNION ALL SELECT session_id, _seq, 'actions' FROM p WHERE n > 1 AND actions IS DISTINCT FROM p_actions
