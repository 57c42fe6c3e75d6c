-- Merged sessions by ISO weekday (1 = Monday) and hour of their UTC start: sessions, distinct
-- users, sessions with both times and their mean minutes.
WITH s AS ({{upsert_sessions}})
SELECT isodow(start_time)::INTEGER AS weekday, hour(start_time)::INTEGER AS hour,
       count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(date_diff('microsecond', start_time, end_time)) AS timed_sessions,
       avg(date_diff('microsecond', start_time, end_time)::DOUBLE / 60000000) AS avg_minutes
FROM s WHERE start_time IS NOT NULL GROUP BY 1, 2
