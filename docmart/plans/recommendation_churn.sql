-- Per user: deliveries and mean Jaccard similarity of each list with the previous delivery's.
WITH d AS (SELECT DISTINCT * FROM recommendation_docs WHERE user_id IS NOT NULL),
s AS (
  SELECT user_id, _seq,
         list_distinct(list_filter(coalesce(recommended_products, []::VARCHAR[]), lambda x: x IS NOT NULL)) AS items
  FROM d
),
p AS (SELECT *, lag(items) OVER (PARTITION BY user_id ORDER BY _seq) AS prev, row_number() OVER (PARTITION BY user_id ORDER BY _seq) AS n FROM s),
j AS (
  SELECT user_id,
         CASE WHEN n = 1 THEN NULL
              WHEN len(list_distinct(list_concat(items, prev))) = 0 THEN 1.0
              ELSE len(list_intersect(items, prev))::DOUBLE / len(list_distinct(list_concat(items, prev))) END AS sim
  FROM p
)
SELECT user_id, count(*) AS versions, avg(sim) AS mean_jaccard FROM j GROUP BY 1
