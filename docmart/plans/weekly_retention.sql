-- Weekly cohorts by first session week (Monday weeks) and active users per later week.
WITH s AS ({{upsert_sessions}}),
a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', start_time) AS DATE) AS week
  FROM s WHERE user_id IS NOT NULL AND start_time IS NOT NULL
),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY 1),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, (date_diff('day', c.cohort_week, a.week) // 7)::INTEGER AS week_offset,
       count(*) AS users, sz.cohort_size
FROM a JOIN c USING (user_id) JOIN sz USING (cohort_week)
GROUP BY c.cohort_week, week_offset, sz.cohort_size
