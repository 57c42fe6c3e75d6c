-- The five products with the largest share of common users for each product.
WITH h AS (
  SELECT DISTINCT user_id, p FROM (SELECT user_id, unnest(recommended_products) AS p FROM market_recommendation_docs)
  WHERE user_id IS NOT NULL AND p IS NOT NULL
), n AS (SELECT p, count(*) AS users FROM h GROUP BY p),
c AS (SELECT x.p AS a, y.p AS b, count(*) AS common FROM h x JOIN h y USING (user_id) WHERE x.p <> y.p GROUP BY ALL HAVING count(*) >= 3),
s AS (SELECT a, b, common, common / (na.users + nb.users - common) AS score FROM c JOIN n na ON na.p = a JOIN n nb ON nb.p = b),
r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS rank FROM s)
SELECT a AS product_id, rank::INT AS rank, b AS related_product_id, common AS common_users, score FROM r WHERE rank <= 5
