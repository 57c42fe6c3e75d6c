-- Per stored issue type: merged tickets, those with a reply from exactly 'bot' or 'support', those
-- answered only by the bot, and of those the ones whose status is exactly resolved or closed.
WITH t AS ({{_merged_tickets}}),
f AS (
  SELECT issue_type,
         coalesce(len(list_filter(messages, lambda m: m.sender = 'bot')) > 0, false) AS bot,
         coalesce(len(list_filter(messages, lambda m: m.sender = 'support')) > 0, false) AS support,
         coalesce(status IN ('resolved', 'closed'), false) AS done
  FROM t
)
SELECT issue_type,
       count(*)::BIGINT AS tickets,
       count(*) FILTER (WHERE bot)::BIGINT AS bot_replied,
       count(*) FILTER (WHERE support)::BIGINT AS support_replied,
       count(*) FILTER (WHERE bot AND NOT support)::BIGINT AS bot_only,
       count(*) FILTER (WHERE bot AND NOT support AND done)::BIGINT AS bot_only_closed,
       (count(*) FILTER (WHERE bot AND NOT support AND done))::DOUBLE / count(*) AS deflection_rate
FROM f GROUP BY issue_type
