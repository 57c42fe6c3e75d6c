-- The ten users with the most merged sessions and their share of all merged sessions.
WITH s AS ({{upsert_sessions}}),
c AS (SELECT user_id, count(*) AS sessions FROM s WHERE user_id IS NOT NULL GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY sessions DESC, user_id) AS rank, user_id, sessions FROM c)
SELECT rank::INTEGER AS rank, user_id, sessions, sessions::DOUBLE / (SELECT count(*) FROM s) AS share
FROM r WHERE rank <= 10
