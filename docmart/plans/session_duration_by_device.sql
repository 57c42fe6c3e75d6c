-- Session counts and minute statistics per device label.
WITH s AS ({{upsert_sessions}}),
t AS (
  SELECT {{_device_label}} AS device,
         date_diff('microsecond', start_time, end_time)::DOUBLE / 60000000 AS minutes
  FROM s
)
SELECT device, count(*) AS sessions, count(minutes) AS timed_sessions,
       avg(minutes) AS avg_minutes, min(minutes) AS min_minutes, max(minutes) AS max_minutes
FROM t GROUP BY 1
