-- Per product of the merged reviews: reviews, valid ratings, mean valid rating, approvals.
WITH r AS ({{_merged_reviews}})
SELECT product_id, count(*) AS reviews,
       count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated_reviews,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
       count(*) FILTER (WHERE moderation_status = 'approved') AS approved
FROM r WHERE product_id IS NOT NULL GROUP BY 1
