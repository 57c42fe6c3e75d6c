SELECT 'session_docs' AS table_name, _seq, _extracted_at, session_id AS k FROM session_docs
UNION ALL SELECT 'event_docs', _seq, _extracted_at, event_id FROM event_docs
UNION ALL SELECT 'ticket_docs', _seq, _extracted_at, ticket_id FROM ticket_docs
UNION ALL SELECT 'recommendation_docs', _seq, _extracted_at, user_id FROM recommendation_docs
UNION ALL SELECT 'review_docs', _seq, _extracted_at, review_id FROM review_docs
