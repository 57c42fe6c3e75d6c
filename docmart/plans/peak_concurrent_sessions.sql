-- Peak number of sessions open at one instant per UTC day, by brute force over candidate instants
-- (every session start and every midnight).
WITH s AS ({{upsert_sessions}}),
v AS (SELECT start_time, end_time FROM s WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time),
cand AS (
  SELECT DISTINCT start_time AS t FROM v
  UNION
  SELECT unnest(generate_series(date_trunc('day', min(start_time)), date_trunc('day', max(end_time)), INTERVAL 1 DAY)) FROM v
),
o AS (
  SELECT c.t, count(v.start_time) AS n FROM cand c LEFT JOIN v ON v.start_time <= c.t AND c.t < v.end_time GROUP BY c.t
)
SELECT CAST(t AS DATE) AS day, max(n) AS peak_sessions FROM o GROUP BY 1 HAVING max(n) > 0
