-- First and last UTC year of the archive and of the bestseller lists.
WITH t AS (SELECT (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles)
SELECT 'articles' AS source, CAST(min(year(ts)) AS INT) AS year_min, CAST(max(year(ts)) AS INT) AS year_max FROM t
UNION ALL
SELECT 'book_lists', CAST(min(year(d)) AS INT), CAST(max(year(d)) AS INT)
FROM (SELECT CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}')
                  THEN try_strptime(published_date, '%Y-%m-%d') END AS d FROM book_lists)
