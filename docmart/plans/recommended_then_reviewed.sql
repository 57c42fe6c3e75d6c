-- Merged reviews of products that an earlier-or-same-time delivery had recommended to the reviewer.
WITH r AS ({{_merged_reviews}}),
i AS (SELECT user_id, _extracted_at, unnest(recommended_products) AS product_id FROM recommendation_docs)
SELECT r.review_id, r.user_id, r.product_id, min(i._extracted_at) AS first_recommended_at
FROM r JOIN i ON i.user_id = r.user_id AND i.product_id = r.product_id AND i._extracted_at <= r.submitted_at
WHERE r.submitted_at IS NOT NULL
GROUP BY ALL
