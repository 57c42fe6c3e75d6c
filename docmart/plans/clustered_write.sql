-- The merged sessions with their UTC start date.
WITH s AS ({{upsert_sessions}})
SELECT *, CAST(start_time AS DATE) AS start_date FROM s
