-- Users with merged tickets or reviews but no merged session.
WITH s AS ({{upsert_sessions}}), t AS ({{_merged_tickets}}), r AS ({{_merged_reviews}}),
u AS (SELECT user_id FROM t UNION SELECT user_id FROM r)
SELECT u.user_id,
       (SELECT count(*) FROM t WHERE t.user_id = u.user_id) AS tickets,
       (SELECT count(*) FROM r WHERE r.user_id = u.user_id) AS reviews
FROM u WHERE u.user_id IS NOT NULL AND u.user_id NOT IN (SELECT user_id FROM s WHERE user_id IS NOT NULL)
