-- Per number of distinct device labels a user's merged sessions carry: users and their sessions.
WITH s AS ({{upsert_sessions}}),
u AS (
  SELECT user_id, count(DISTINCT {{_device_label}})::INTEGER AS devices_used, count(*) AS sessions
  FROM s WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT devices_used, count(*) AS users, sum(sessions)::BIGINT AS sessions FROM u GROUP BY devices_used
