-- Shop funnel per device label.
WITH s AS ({{upsert_sessions}}),
t AS (
  SELECT {{_device_label}} AS device,
         coalesce(list_contains(pages_visited, '/cart'), false) AS cart,
         coalesce(list_contains(pages_visited, '/checkout'), false) AS checkout,
         coalesce(list_contains(actions, 'purchase'), false) AS purchase
  FROM s
)
SELECT device, count(*) AS sessions,
       count(*) FILTER (WHERE cart) AS with_cart,
       count(*) FILTER (WHERE checkout) AS with_checkout,
       count(*) FILTER (WHERE purchase) AS with_purchase,
       (count(*) FILTER (WHERE purchase))::DOUBLE / count(*) AS purchase_rate
FROM t GROUP BY 1
