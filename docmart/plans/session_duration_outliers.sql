-- Sessions more than three population standard deviations from their user's mean minutes.
WITH s AS ({{upsert_sessions}}),
t AS (
  SELECT session_id, user_id, date_diff('microsecond', start_time, end_time)::DOUBLE / 60000000 AS minutes
  FROM s WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
),
u AS (SELECT user_id, avg(minutes) AS user_mean, stddev_pop(minutes) AS user_std FROM t GROUP BY 1)
SELECT session_id, user_id, minutes, user_mean, user_std, (minutes - user_mean) / user_std AS z
FROM t JOIN u USING (user_id)
WHERE user_std > 0 AND abs((minutes - user_mean) / user_std) > 3
