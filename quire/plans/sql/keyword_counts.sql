-- Keyword occurrences by keyword, kind, capped rank, UTC year and month, 2022-2024.
WITH t AS (SELECT keywords, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles),
k AS (SELECT unnest(keywords, recursive := true), ts FROM t WHERE ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00')
SELECT value AS keyword, name AS kind, CAST(CASE WHEN rank > 20 THEN 20 ELSE rank END AS INT) AS capped_rank,
       CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month, count(*) AS count
FROM k GROUP BY ALL
