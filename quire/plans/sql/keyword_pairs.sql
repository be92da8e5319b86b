-- Articles sharing each unordered pair of distinct keyword values.
WITH v AS (SELECT DISTINCT article_id, unnest(keywords).value AS v FROM articles),
nn AS (SELECT * FROM v WHERE v IS NOT NULL)
SELECT a.v AS keyword_a, b.v AS keyword_b, count(*) AS n_articles
FROM nn a JOIN nn b ON a.article_id = b.article_id AND a.v < b.v
GROUP BY ALL
