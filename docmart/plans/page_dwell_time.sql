-- Per path merged events mention: events, those whose details object has a whole-number 'ms'
-- member, and the mean, smallest, largest and total of those milliseconds.
WITH e AS ({{upsert_events}}),
p AS (
  SELECT CASE WHEN json_type(details) = 'VARCHAR' THEN details ->> '$'
              WHEN json_type(details) = 'OBJECT' AND json_type(details, '$.path') = 'VARCHAR' THEN details ->> '$.path'
         END AS path,
         CASE WHEN json_type(details) = 'OBJECT' AND json_type(details, '$.ms') IN ('UBIGINT', 'BIGINT')
              THEN try_cast(details ->> '$.ms' AS BIGINT) END AS ms
  FROM e
)
SELECT path, count(*)::BIGINT AS events, count(ms)::BIGINT AS timed_events, avg(ms)::DOUBLE AS avg_ms,
       min(ms) AS min_ms, max(ms) AS max_ms, sum(ms)::BIGINT AS total_ms
FROM p WHERE path IS NOT NULL GROUP BY path
