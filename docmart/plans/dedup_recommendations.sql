-- Unmerged recommendation deliveries without those superseded by a strictly later last_updated
-- for the same non-NULL user.
WITH d AS (SELECT DISTINCT * FROM recommendation_docs)
SELECT a._seq, a.user_id, a.recommended_products, a.last_updated
FROM d a
WHERE NOT EXISTS (
  SELECT 1 FROM d b WHERE b.user_id = a.user_id AND b.last_updated > a.last_updated
)
