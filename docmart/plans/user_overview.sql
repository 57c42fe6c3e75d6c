-- One profile row per user of the merged sessions, tickets, reviews and recommendations.
WITH s AS ({{upsert_sessions}}), t AS ({{_merged_tickets}}), r AS ({{_merged_reviews}}), c AS ({{_merged_recommendations}}),
u AS (
  SELECT user_id FROM s UNION SELECT user_id FROM t UNION SELECT user_id FROM r UNION SELECT user_id FROM c
),
su AS (SELECT user_id, count(*) AS sessions, max(start_time) AS last_session_start FROM s GROUP BY 1),
tu AS (SELECT user_id, count(*) AS tickets, count(*) FILTER (WHERE status IN ('open', 'pending')) AS open_tickets FROM t GROUP BY 1),
ru AS (SELECT user_id, count(*) AS reviews FROM r GROUP BY 1)
SELECT u.user_id, coalesce(su.sessions, 0) AS sessions, su.last_session_start,
       coalesce(tu.tickets, 0) AS tickets, coalesce(tu.open_tickets, 0) AS open_tickets,
       coalesce(ru.reviews, 0) AS reviews, u.user_id IN (SELECT user_id FROM c) AS has_recommendation
FROM u LEFT JOIN su USING (user_id) LEFT JOIN tu USING (user_id) LEFT JOIN ru USING (user_id)
WHERE u.user_id IS NOT NULL
