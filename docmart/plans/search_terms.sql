-- Search terms from '/search?q=' pages, up to the first '&'.
WITH s AS ({{upsert_sessions}}),
p AS (SELECT unnest(pages_visited) AS page FROM s),
t AS (SELECT split_part(substr(page, 11), '&', 1) AS term FROM p WHERE starts_with(page, '/search?q='))
SELECT term, count(*) AS searches FROM t WHERE term <> '' GROUP BY 1
