-- Hours from a review's first delivery to its first delivered decision.
WITH d AS (SELECT DISTINCT * FROM review_docs WHERE review_id IS NOT NULL),
f AS (SELECT review_id, arg_min(_extracted_at, _seq) AS first_seen_at FROM d GROUP BY 1),
x AS (
  SELECT review_id, arg_min(_extracted_at, _seq) AS decided_at, arg_min(moderation_status, _seq) AS decided_status
  FROM d WHERE moderation_status IN ('approved', 'rejected', 'flagged') GROUP BY 1
)
SELECT f.review_id, f.first_seen_at, x.decided_at, x.decided_status,
       date_diff('microsecond', f.first_seen_at, x.decided_at)::DOUBLE / 3600000000 AS hours
FROM f LEFT JOIN x USING (review_id)
