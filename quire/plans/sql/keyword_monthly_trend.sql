-- Occurrences of each keyword value per UTC month, with the previous calendar month's count.
WITH t AS (SELECT keywords, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles),
k AS (SELECT unnest(keywords).value AS keyword, ts FROM t WHERE ts IS NOT NULL),
c AS (SELECT keyword, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, count(*) AS count
      FROM k WHERE keyword IS NOT NULL GROUP BY ALL)
SELECT c.keyword, c.year, c.month, printf('%04d/%02d', c.year, c.month) AS year_month, c.count,
       coalesce(p.count, 0) AS prev_count, c.count - coalesce(p.count, 0) AS change
FROM c LEFT JOIN c p ON p.keyword = c.keyword AND p.year * 12 + p.month = c.year * 12 + c.month - 1
