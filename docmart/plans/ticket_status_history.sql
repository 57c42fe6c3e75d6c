-- First delivery of each ticket and every delivery whose status differs from the previous one.
WITH d AS (SELECT DISTINCT * FROM ticket_docs WHERE ticket_id IS NOT NULL),
h AS (
  SELECT ticket_id, _seq, status, _extracted_at,
         lag(status) OVER (PARTITION BY ticket_id ORDER BY _seq) AS previous_status,
         row_number() OVER (PARTITION BY ticket_id ORDER BY _seq) AS n
  FROM d
)
SELECT ticket_id, _seq, status, previous_status, _extracted_at AS changed_at
FROM h WHERE n = 1 OR status IS DISTINCT FROM previous_status
