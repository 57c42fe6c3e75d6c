-- Each delivery valid from its arrival until the same user's next arrival.
WITH d AS (SELECT DISTINCT * FROM recommendation_docs WHERE user_id IS NOT NULL)
SELECT _seq, user_id, recommended_products, last_updated, _extracted_at AS valid_from,
       lead(_extracted_at) OVER (PARTITION BY user_id ORDER BY _seq) AS valid_to,
       lead(_seq) OVER (PARTITION BY user_id ORDER BY _seq) IS NULL AS is_current
FROM d
