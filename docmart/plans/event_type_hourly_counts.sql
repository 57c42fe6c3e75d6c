-- Merged events per UTC hour and stored event type.
WITH e AS ({{upsert_events}})
SELECT date_trunc('hour', "timestamp") AS hour, event_type, count(*) AS events
FROM e WHERE "timestamp" IS NOT NULL GROUP BY ALL
