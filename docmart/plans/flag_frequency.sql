-- Reviews per moderation status and distinct flag.
WITH r AS ({{_merged_reviews}}),
f AS (SELECT DISTINCT review_id, moderation_status, unnest(flags) AS flag FROM r)
SELECT moderation_status, flag, count(*) AS reviews FROM f WHERE flag IS NOT NULL GROUP BY ALL
