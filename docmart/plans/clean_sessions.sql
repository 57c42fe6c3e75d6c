-- Cleaned unmerged sessions: drop a delivery when another one with the same non-NULL session_id
-- starts strictly later; then impute a missing start and fill missing lists.
WITH d AS (SELECT DISTINCT * FROM session_docs)
SELECT a._seq, a.session_id, a.user_id,
       CASE WHEN a.start_time IS NULL AND a.end_time IS NOT NULL THEN a.end_time - INTERVAL 1 HOUR
            ELSE a.start_time END AS start_time,
       a.end_time,
       coalesce(a.pages_visited, []::VARCHAR[]) AS pages_visited,
       a.device,
       coalesce(a.actions, []::VARCHAR[]) AS actions
FROM d a
WHERE NOT EXISTS (
  SELECT 1 FROM d b WHERE b.session_id = a.session_id AND b.start_time > a.start_time
)
