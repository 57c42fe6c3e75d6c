-- Rows of each warehouse table after a first load: the distinct non-NULL keys of its export.
SELECT 'user_sessions' AS table_name, count(DISTINCT session_id) AS row_count FROM session_docs
UNION ALL SELECT 'event_logs', count(DISTINCT event_id) FROM event_docs
UNION ALL SELECT 'support_tickets', count(DISTINCT ticket_id) FROM ticket_docs
UNION ALL SELECT 'user_recommendations', count(DISTINCT user_id) FROM recommendation_docs
UNION ALL SELECT 'moderation_queue', count(DISTINCT review_id) FROM review_docs
