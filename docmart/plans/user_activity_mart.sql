-- Activity mart over the merged sessions: one row per user and device-flag combination.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY session_id ORDER BY _seq) AS first_rank,
         row_number() OVER (PARTITION BY session_id ORDER BY _seq DESC) AS last_rank
  FROM session_docs WHERE session_id IS NOT NULL
),
f AS (SELECT session_id, start_time, device FROM ranked WHERE first_rank = 1),
l AS (SELECT session_id, user_id, end_time, pages_visited, actions FROM ranked WHERE last_rank = 1),
s AS (
  SELECT l.user_id, f.start_time, l.end_time, l.pages_visited, l.actions,
         coalesce(f.device = 'mobile', false) AS m, coalesce(f.device = 'desktop', false) AS d,
         coalesce(f.device = 'tablet', false) AS t, coalesce(f.device = 'other', false) AS o
  FROM f JOIN l USING (session_id)
),
g AS (
  SELECT user_id, m, d, t, o, count(*) AS n,
         sum(date_diff('microsecond', start_time, end_time))::HUGEINT AS us,
         sum(nullif(len(pages_visited), 0))::HUGEINT AS pages,
         count(nullif(len(pages_visited), 0)) AS paged,
         sum(nullif(len(actions), 0)) AS acts
  FROM s GROUP BY ALL
),
pc AS (
  SELECT user_id, page, count(*) AS c
  FROM (SELECT user_id, unnest(pages_visited) AS page FROM s WHERE user_id IS NOT NULL)
  GROUP BY ALL
),
top AS (
  SELECT user_id, page FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, page ASC NULLS LAST) AS r FROM pc
  ) WHERE r = 1
)
SELECT g.user_id,
       g.n::INTEGER AS session_count,
       (CASE WHEN g.us < 0 THEN -((-g.us * 2 + 60000000) // 120000000)
             ELSE (g.us * 2 + 60000000) // 120000000 END)::INTEGER AS total_session_time,
       CASE WHEN g.paged > 0 THEN (((g.pages * 200 + g.paged) // (2 * g.paged))::DECIMAL(18,0) / 100)::DECIMAL(10,2) END
         AS avg_pages_visited,
       g.acts::INTEGER AS total_actions,
       top.page AS most_visited_page,
       CASE WHEN g.m THEN 'mobile' WHEN g.d THEN 'desktop' WHEN g.t THEN 'tablet' ELSE 'other' END AS primary_device
FROM g LEFT JOIN top ON g.user_id = top.user_id
