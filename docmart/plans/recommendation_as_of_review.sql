-- For each merged review, the reviewer's delivery with the largest _seq arrived by submission time.
WITH r AS ({{_merged_reviews}}),
d AS (SELECT DISTINCT * FROM recommendation_docs WHERE user_id IS NOT NULL),
m AS (
  SELECT r.review_id, max(d._seq) AS rec_seq
  FROM r LEFT JOIN d ON d.user_id = r.user_id AND d._extracted_at <= r.submitted_at
  GROUP BY r.review_id
)
SELECT m.review_id, m.rec_seq, d._extracted_at AS rec_extracted_at,
       CASE WHEN m.rec_seq IS NULL THEN NULL ELSE coalesce(list_contains(d.recommended_products, r.product_id), false) END
         AS product_recommended
FROM m JOIN r USING (review_id) LEFT JOIN d ON d._seq = m.rec_seq
