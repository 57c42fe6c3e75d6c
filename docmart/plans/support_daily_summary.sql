-- Tickets per UTC creation day and issue type: count, still open, mean resolution hours.
WITH t AS ({{_merged_tickets}})
SELECT CAST(created_at AS DATE) AS day, issue_type, count(*) AS tickets,
       count(*) FILTER (WHERE status IN ('open', 'pending')) AS open_tickets,
       avg(date_diff('microsecond', created_at, updated_at)::DOUBLE / 3600000000) AS avg_resolution_hours
FROM t WHERE created_at IS NOT NULL GROUP BY ALL
