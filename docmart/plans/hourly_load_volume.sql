-- Per export and extract hour: rows, deliveries, copies, and keys whose first delivery fell in it.
WITH r AS ({{_keyed_rows}}), d AS ({{_keyed_deliveries}}),
v AS (SELECT table_name, _extracted_at, count(*) AS rows, count(DISTINCT _seq) AS deliveries FROM r GROUP BY 1, 2),
f AS (SELECT table_name, k, arg_min(_extracted_at, _seq) AS first_at FROM d WHERE k IS NOT NULL GROUP BY 1, 2),
n AS (SELECT table_name, first_at AS _extracted_at, count(*) AS new_keys FROM f GROUP BY 1, 2)
SELECT v.table_name, v._extracted_at AS extracted_at, v.rows, v.deliveries, v.rows - v.deliveries AS copies,
       coalesce(n.new_keys, 0) AS new_keys
FROM v LEFT JOIN n USING (table_name, _extracted_at)
