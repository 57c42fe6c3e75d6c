SELECT user_id, recommended_products, last_updated
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY _seq DESC) AS r FROM recommendation_docs WHERE user_id IS NOT NULL)
WHERE r = 1
