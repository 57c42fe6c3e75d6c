-- Cart sessions and cart sessions without a purchase, per UTC start day.
WITH s AS ({{upsert_sessions}}),
t AS (
  SELECT CAST(start_time AS DATE) AS day,
         coalesce(list_contains(pages_visited, '/cart'), false) AS cart,
         coalesce(list_contains(actions, 'purchase'), false) AS purchase
  FROM s WHERE start_time IS NOT NULL
)
SELECT day, count(*) FILTER (WHERE cart) AS cart_sessions,
       count(*) FILTER (WHERE cart AND NOT purchase) AS abandoned,
       (count(*) FILTER (WHERE cart AND NOT purchase))::DOUBLE / count(*) FILTER (WHERE cart) AS abandon_rate
FROM t GROUP BY 1 HAVING count(*) FILTER (WHERE cart) > 0
