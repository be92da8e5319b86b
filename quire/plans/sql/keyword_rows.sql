-- One row per article keyword with capped rank and UTC year and month.
WITH t AS (SELECT article_id, keywords, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles),
k AS (SELECT article_id, unnest(keywords, recursive := true), ts FROM t)
SELECT article_id, name AS kind, value AS keyword, rank,
       CAST(CASE WHEN rank > 20 THEN 20 ELSE rank END AS INT) AS capped_rank,
       CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month
FROM k
