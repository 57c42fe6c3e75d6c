-- Merged user_recommendations: the last delivery by _seq wins, whatever its last_updated.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _seq DESC) AS last_rank
  FROM recommendation_docs
  WHERE user_id IS NOT NULL
)
SELECT user_id,
       CASE WHEN recommended_products IS NULL THEN NULL ELSE to_json(recommended_products)::VARCHAR END
         AS recommended_products,
       last_updated
FROM ranked WHERE last_rank = 1
