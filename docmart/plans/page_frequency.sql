-- Visits per user and page over all merged sessions, repeats counting.
WITH s AS ({{upsert_sessions}})
SELECT user_id, page, count(*) AS visits
FROM (SELECT user_id, unnest(pages_visited) AS page FROM s)
GROUP BY ALL
