-- Row counts after a full run on an empty warehouse: merged tables, two audit rows, the marts.
WITH s AS ({{upsert_sessions}})
{{load_warehouse}}
UNION ALL SELECT 'transform_log', 2
UNION ALL SELECT 'user_activity_mart', count(*) FROM (
  SELECT DISTINCT user_id, device_mobile, device_desktop, device_tablet, device_other FROM s)
UNION ALL SELECT 'support_efficiency_mart', count(DISTINCT ticket_id) FROM ticket_docs
