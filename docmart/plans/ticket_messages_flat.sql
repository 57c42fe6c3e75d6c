-- One row per message of every merged ticket, with 1-based position and parsed UTC send time.
WITH t AS ({{_merged_tickets}}),
m AS (SELECT ticket_id, unnest(messages) AS m, unnest(range(1, len(messages) + 1)) AS position FROM t)
SELECT ticket_id, position::INTEGER AS position, m.sender AS sender, m.message AS message,
       CASE WHEN regexp_matches(m."timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
            THEN try_cast(m."timestamp" AS TIMESTAMP) END AS sent_at
FROM m
