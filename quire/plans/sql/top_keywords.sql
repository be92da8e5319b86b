-- The seven keyword values with most occurrences in 2022-2024.
WITH t AS (SELECT keywords, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles),
k AS (SELECT unnest(keywords).value AS keyword FROM t WHERE ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00')
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, keyword) AS INT) AS position, keyword, count(*) AS total
FROM k WHERE keyword IS NOT NULL GROUP BY keyword
ORDER BY total DESC, keyword LIMIT 7
