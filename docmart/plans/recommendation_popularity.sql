-- Per product: users whose current list holds it, and its occurrences over all current lists.
WITH r AS ({{_merged_recommendations}}),
i AS (SELECT user_id, unnest(recommended_products) AS product_id FROM r)
SELECT product_id, count(DISTINCT user_id) AS users, count(*) AS occurrences
FROM i WHERE product_id IS NOT NULL GROUP BY 1
