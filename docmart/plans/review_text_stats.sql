-- Review text presence and length in code points per moderation status.
WITH r AS ({{_merged_reviews}})
SELECT moderation_status, count(*) AS reviews, count(review_text) AS with_text,
       avg(length(review_text)) AS avg_chars, max(length(review_text))::INTEGER AS max_chars
FROM r GROUP BY 1
