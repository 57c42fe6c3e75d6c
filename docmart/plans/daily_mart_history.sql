-- For each day of January 2024, both tables merged again from what had been extracted by its end.
WITH days AS (SELECT unnest(range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY))::DATE AS day),
s AS (
  SELECT day, session_id, min_by(struct_pack(v := start_time), _seq).v AS start_time,
         max_by(struct_pack(v := user_id), _seq).v AS user_id, max_by(struct_pack(v := end_time), _seq).v AS end_time
  FROM days JOIN session_docs ON _extracted_at <= day + INTERVAL 1 DAY
  WHERE session_id IS NOT NULL GROUP BY ALL
),
t AS (
  SELECT day, ticket_id, min_by(struct_pack(v := created_at), _seq).v AS created_at,
         max_by(struct_pack(v := status), _seq).v AS status, max_by(struct_pack(v := updated_at), _seq).v AS updated_at
  FROM days JOIN ticket_docs ON _extracted_at <= day + INTERVAL 1 DAY
  WHERE ticket_id IS NOT NULL GROUP BY ALL
),
per_s AS (
  SELECT day, count(*) AS sessions, count(DISTINCT user_id) AS users,
         sum(date_diff('microsecond', start_time, end_time))::DOUBLE / 60000000 AS session_minutes
  FROM s GROUP BY day
),
per_t AS (
  SELECT day, count(*) AS tickets, count(*) FILTER (status IN ('open', 'pending')) AS open_tickets,
         avg(date_diff('microsecond', created_at, updated_at)::DOUBLE) / 3600000000 AS avg_resolution_hours
  FROM t GROUP BY day
)
SELECT day, coalesce(sessions, 0) AS sessions, coalesce(users, 0) AS users, session_minutes,
       coalesce(tickets, 0) AS tickets, coalesce(open_tickets, 0) AS open_tickets, avg_resolution_hours
FROM days LEFT JOIN per_s USING (day) LEFT JOIN per_t USING (day)
