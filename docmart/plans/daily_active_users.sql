-- Sessions and distinct users per UTC day of session start, over the merged sessions.
WITH s AS ({{upsert_sessions}})
SELECT CAST(start_time AS DATE) AS day, count(*) AS sessions, count(DISTINCT user_id) AS active_users
FROM s WHERE start_time IS NOT NULL GROUP BY 1
