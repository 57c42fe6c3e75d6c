-- Messages of merged tickets with a readable send time, per UTC day and sender: messages, distinct
-- tickets, mean message length in characters.
WITH m AS ({{ticket_messages_flat}})
SELECT sent_at::DATE AS day, sender, count(*) AS messages, count(DISTINCT ticket_id) AS tickets,
       avg(length(message))::DOUBLE AS avg_chars
FROM m WHERE sent_at IS NOT NULL GROUP BY 1, 2
