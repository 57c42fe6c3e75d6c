-- Pending merged reviews by waiting time at 2024-02-01 00:00:00 UTC.
WITH r AS ({{_merged_reviews}}),
a AS (
  SELECT date_diff('microsecond', submitted_at, TIMESTAMPTZ '2024-02-01 00:00:00+00') AS us, submitted_at
  FROM r WHERE moderation_status = 'pending'
)
SELECT CASE WHEN submitted_at IS NULL THEN 'unknown'
            WHEN us < 24 * 3600000000 THEN '<1d'
            WHEN us < 72 * 3600000000 THEN '1-3d'
            WHEN us < 168 * 3600000000 THEN '3-7d'
            ELSE '>=7d' END AS age_bucket,
       count(*) AS reviews
FROM a GROUP BY 1
