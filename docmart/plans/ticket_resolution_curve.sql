-- Share of tickets of each type still open after each number of hours at which one was resolved.
WITH t AS (
  SELECT issue_type, status NOT IN ('open', 'pending') AS resolved, date_diff('microsecond', created_at,
         CASE WHEN status IN ('open', 'pending') THEN TIMESTAMP '2024-02-01' ELSE updated_at END) AS micros
  FROM ({{_merged_tickets}}) WHERE status IS NOT NULL
), h AS (SELECT issue_type, resolved, ceil(micros / 3600000000)::INT AS hours FROM t WHERE micros >= 0),
r AS (
  SELECT d.issue_type, d.hours, count(*) AS at_risk, count(*) FILTER (h.resolved AND h.hours = d.hours) AS resolved
  FROM (SELECT DISTINCT issue_type, hours FROM h WHERE resolved) d
  JOIN h ON h.issue_type IS NOT DISTINCT FROM d.issue_type AND h.hours >= d.hours
  GROUP BY ALL
)
SELECT *, product(1 - resolved / at_risk) OVER (PARTITION BY issue_type ORDER BY hours) AS open_share FROM r
