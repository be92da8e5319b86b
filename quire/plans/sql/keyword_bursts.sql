-- Runs of articles on one keyword with less than 48 hours between neighbours.
WITH t AS (SELECT article_id, keywords, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles),
k AS (SELECT article_id, ts, unnest(keywords).value AS keyword FROM t WHERE ts IS NOT NULL),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY keyword ORDER BY ts) < INTERVAL 48 HOURS AS near FROM k WHERE keyword IS NOT NULL),
r AS (SELECT *, count(*) FILTER (near IS DISTINCT FROM true) OVER (PARTITION BY keyword ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT keyword, min(ts) AS started, max(ts) AS ended, count(DISTINCT article_id) AS articles FROM r GROUP BY keyword, run
