-- Keys delivered in more than one distinct delivery, per export.
WITH d AS ({{_keyed_deliveries}})
SELECT table_name, k AS key_value, count(*) AS deliveries
FROM d WHERE k IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
