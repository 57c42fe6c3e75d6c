-- Merged moderation_queue: review content and coerced integer rating from the first delivery,
-- moderation status and flags (JSON text) from the last.
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY review_id ORDER BY _seq) AS first_rank,
         row_number() OVER (PARTITION BY review_id ORDER BY _seq DESC) AS last_rank
  FROM review_docs
  WHERE review_id IS NOT NULL
),
f AS (
  SELECT review_id, user_id, product_id, nullif(review_text, '') AS review_text, submitted_at,
         CASE
           WHEN rating IS NULL THEN 0
           WHEN json_type(rating) IN ('BIGINT', 'UBIGINT') THEN coalesce(try_cast(rating AS INTEGER), 0)
           WHEN json_type(rating) = 'DOUBLE' THEN coalesce(try_cast(trunc(try_cast(rating AS DOUBLE)) AS INTEGER), 0)
           WHEN json_type(rating) = 'BOOLEAN' THEN CASE WHEN rating = 'true' THEN 1 ELSE 0 END
           WHEN json_type(rating) = 'VARCHAR' AND regexp_matches(rating ->> '$', '^\s*[+-]?[0-9]+\s*$')
             THEN coalesce(try_cast(regexp_replace(rating ->> '$', '^\s+|\s+$', '', 'g') AS INTEGER), 0)
           ELSE 0
         END AS rating
  FROM ranked WHERE first_rank = 1
),
l AS (SELECT review_id, moderation_status, flags FROM ranked WHERE last_rank = 1)
SELECT f.review_id, f.user_id, f.product_id, f.review_text, f.rating, l.moderation_status,
       CASE WHEN l.flags IS NULL THEN NULL ELSE to_json(l.flags)::VARCHAR END AS flags,
       f.submitted_at
FROM f JOIN l USING (review_id)
