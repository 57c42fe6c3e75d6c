-- Validation of staged lines: the first failed rule gives the reason.
WITH l AS (SELECT line_no, collection, regexp_replace(body, '^\s+|\s+$', '', 'g') AS b FROM export_lines),
p AS (
  SELECT *, CASE WHEN json_valid(b) THEN json_type(b) = 'OBJECT' ELSE false END AS obj,
         collection IN ('UserSessions', 'EventLogs', 'SupportTickets', 'UserRecommendations', 'ModerationQueue') AS known
  FROM l
),
k AS (
  SELECT *,
         CASE WHEN obj THEN CASE collection
           WHEN 'UserSessions' THEN json_type(b, '$.session_id')
           WHEN 'EventLogs' THEN json_type(b, '$.event_id')
           WHEN 'SupportTickets' THEN json_type(b, '$.ticket_id')
           WHEN 'UserRecommendations' THEN json_type(b, '$.user_id')
           WHEN 'ModerationQueue' THEN json_type(b, '$.review_id') END END AS kt,
         CASE WHEN obj THEN CASE collection
           WHEN 'UserSessions' THEN b ->> '$.session_id'
           WHEN 'EventLogs' THEN b ->> '$.event_id'
           WHEN 'SupportTickets' THEN b ->> '$.ticket_id'
           WHEN 'UserRecommendations' THEN b ->> '$.user_id'
           WHEN 'ModerationQueue' THEN b ->> '$.review_id' END END AS kv,
         CASE WHEN obj THEN CASE collection
           WHEN 'UserSessions' THEN coalesce(json_type(b, '$.pages_visited') NOT IN ('ARRAY', 'NULL'), false)
                                 OR coalesce(json_type(b, '$.actions') NOT IN ('ARRAY', 'NULL'), false)
           WHEN 'SupportTickets' THEN coalesce(json_type(b, '$.messages') NOT IN ('ARRAY', 'NULL'), false)
           WHEN 'UserRecommendations' THEN coalesce(json_type(b, '$.recommended_products') NOT IN ('ARRAY', 'NULL'), false)
           WHEN 'ModerationQueue' THEN coalesce(json_type(b, '$.flags') NOT IN ('ARRAY', 'NULL'), false)
           ELSE false END END AS bad_list
  FROM p
),
r AS (
  SELECT *, CASE WHEN NOT obj THEN 'malformed'
                 WHEN NOT known THEN 'unknown_collection'
                 WHEN kt IS NULL OR kt = 'NULL' THEN 'missing_key'
                 WHEN kt <> 'VARCHAR' THEN 'bad_key_type'
                 WHEN bad_list THEN 'bad_field_type' END AS reason
  FROM k
)
SELECT line_no, collection, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason,
       CASE WHEN obj AND known AND kt = 'VARCHAR' THEN kv END AS doc_key
FROM r
