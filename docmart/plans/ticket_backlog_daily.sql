-- Open or pending tickets at the end of each January 2024 day, by brute force per cut-off.
WITH d AS (SELECT DISTINCT * FROM ticket_docs WHERE ticket_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY)) AS DATE) AS day),
s AS (
  SELECT days.day, d.ticket_id, arg_max_null(d.status, d._seq) AS status
  FROM days JOIN d ON d._extracted_at <= CAST(days.day + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
  GROUP BY days.day, d.ticket_id
)
SELECT days.day, count(s.ticket_id) FILTER (WHERE s.status IN ('open', 'pending')) AS open_tickets
FROM days LEFT JOIN s USING (day) GROUP BY days.day
