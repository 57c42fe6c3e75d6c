-- Rule violations per export over distinct deliveries: NULL keys, keys over 50 characters, and
-- deliveries with any other short-text column over 50 characters.
WITH s AS (SELECT DISTINCT _seq, session_id AS k, (length(user_id) > 50 OR length(device) > 50) AS lv FROM session_docs),
e AS (SELECT DISTINCT _seq, event_id AS k, length(event_type) > 50 AS lv FROM event_docs),
t AS (SELECT DISTINCT _seq, ticket_id AS k, (length(user_id) > 50 OR length(status) > 50 OR length(issue_type) > 50) AS lv FROM ticket_docs),
r AS (SELECT DISTINCT _seq, user_id AS k, false AS lv FROM recommendation_docs),
m AS (SELECT DISTINCT _seq, review_id AS k, (length(user_id) > 50 OR length(product_id) > 50 OR length(moderation_status) > 50) AS lv FROM review_docs),
a AS (
  SELECT 'session_docs' AS table_name, * FROM s UNION ALL SELECT 'event_docs', * FROM e
  UNION ALL SELECT 'ticket_docs', * FROM t UNION ALL SELECT 'recommendation_docs', * FROM r
  UNION ALL SELECT 'review_docs', * FROM m
),
c AS (
  SELECT table_name, count(*) FILTER (WHERE k IS NULL) AS null_key, count(*) FILTER (WHERE length(k) > 50) AS long_key,
         count(*) FILTER (WHERE coalesce(lv, false)) AS long_value
  FROM a GROUP BY 1
)
SELECT table_name, 'null_key' AS rule, null_key AS violations FROM c
UNION ALL SELECT table_name, 'long_key', long_key FROM c
UNION ALL SELECT table_name, 'long_value', long_value FROM c
