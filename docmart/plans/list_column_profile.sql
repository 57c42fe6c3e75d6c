-- Per export and list field, over distinct deliveries (one per _seq): deliveries, NULL lists, empty
-- lists, lists holding a NULL, lists repeating a non-NULL value, mean length of non-NULL lists.
-- Every field gets a row, with zero counts when its export is empty.
WITH fields(table_name, column_name) AS (
  VALUES ('session_docs', 'pages_visited'), ('session_docs', 'actions'),
         ('recommendation_docs', 'recommended_products'), ('review_docs', 'flags')
),
lists AS (
  SELECT DISTINCT ON (_seq) 'session_docs' AS table_name, 'pages_visited' AS column_name, pages_visited AS a FROM session_docs
  UNION ALL
  SELECT DISTINCT ON (_seq) 'session_docs', 'actions', actions FROM session_docs
  UNION ALL
  SELECT DISTINCT ON (_seq) 'recommendation_docs', 'recommended_products', recommended_products FROM recommendation_docs
  UNION ALL
  SELECT DISTINCT ON (_seq) 'review_docs', 'flags', flags FROM review_docs
),
counts AS (
  SELECT table_name, column_name, count(*) AS deliveries,
         count(*) FILTER (WHERE a IS NULL) AS null_lists,
         count(*) FILTER (WHERE len(a) = 0) AS empty_lists,
         count(*) FILTER (WHERE list_count(a) < len(a)) AS with_null_elements,
         count(*) FILTER (WHERE len(list_distinct(a)) < list_count(a)) AS with_repeats,
         avg(len(a))::DOUBLE AS avg_length
  FROM lists GROUP BY table_name, column_name
)
SELECT f.table_name, f.column_name, coalesce(c.deliveries, 0) AS deliveries,
       coalesce(c.null_lists, 0) AS null_lists, coalesce(c.empty_lists, 0) AS empty_lists,
       coalesce(c.with_null_elements, 0) AS with_null_elements, coalesce(c.with_repeats, 0) AS with_repeats,
       c.avg_length
FROM fields f LEFT JOIN counts c USING (table_name, column_name)
