-- Per export and UTC extract day: deliveries, and those over 24 hours after their business time.
WITH b AS (
  SELECT DISTINCT 'session_docs' AS table_name, _seq, _extracted_at, coalesce(end_time, start_time) AS bt FROM session_docs
  UNION ALL SELECT DISTINCT 'event_docs', _seq, _extracted_at, "timestamp" FROM event_docs
  UNION ALL SELECT DISTINCT 'ticket_docs', _seq, _extracted_at, updated_at FROM ticket_docs
  UNION ALL SELECT DISTINCT 'recommendation_docs', _seq, _extracted_at, last_updated FROM recommendation_docs
  UNION ALL SELECT DISTINCT 'review_docs', _seq, _extracted_at, submitted_at FROM review_docs
)
SELECT table_name, CAST(_extracted_at AS DATE) AS extract_date, count(*) AS deliveries,
       count(*) FILTER (WHERE date_diff('microsecond', bt, _extracted_at) > 86400000000) AS late
FROM b GROUP BY 1, 2
