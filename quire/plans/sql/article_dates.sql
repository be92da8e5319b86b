-- Parsed UTC time and calendar parts of every article.
WITH t AS (SELECT article_id, pub_date, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles)
SELECT article_id, pub_date, ts AS pub_ts, ts IS NOT NULL AS valid,
       CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, CAST(day(ts) AS INT) AS day,
       CAST(strftime(ts, '%U') AS INT) AS week, strftime(ts, '%Y/%m') AS year_month
FROM t
