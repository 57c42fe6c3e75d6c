SELECT q.review_id, q.user_id, q.product_id, q.review_text, q.rating, q.moderation_status,
       from_json(q.flags, '["VARCHAR"]') AS flags, q.submitted_at
FROM ({{upsert_moderation}}) q
