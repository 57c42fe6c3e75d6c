SELECT f.ticket_id, f.user_id, l.status, f.issue_type, l.messages, f.created_at, l.updated_at
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY _seq) AS r FROM ticket_docs WHERE ticket_id IS NOT NULL) WHERE r = 1) f
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY _seq DESC) AS r FROM ticket_docs WHERE ticket_id IS NOT NULL) WHERE r = 1) l
USING (ticket_id)
