-- Users whose last-arriving list is older than the newest list they received.
WITH d AS (SELECT DISTINCT * FROM recommendation_docs WHERE user_id IS NOT NULL),
u AS (
  SELECT user_id, max(_seq) AS last_seq, arg_max_null(last_updated, _seq) AS last_updated,
         max(last_updated) AS newest_updated, count(*) AS deliveries
  FROM d GROUP BY 1
)
SELECT * FROM u WHERE newest_updated IS NOT NULL AND (last_updated IS NULL OR last_updated < newest_updated)
