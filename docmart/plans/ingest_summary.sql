-- Per export: rows, distinct deliveries, copies, distinct keys, deliveries without a key.
WITH r AS ({{_keyed_rows}}), d AS ({{_keyed_deliveries}}),
rc AS (SELECT table_name, count(*) AS total_rows FROM r GROUP BY 1),
dc AS (SELECT table_name, count(*) AS deliveries, count(DISTINCT k) AS distinct_keys,
              count(*) FILTER (WHERE k IS NULL) AS null_key_deliveries FROM d GROUP BY 1)
SELECT table_name, total_rows, deliveries, total_rows - deliveries AS copies, distinct_keys, null_key_deliveries
FROM rc JOIN dc USING (table_name)
