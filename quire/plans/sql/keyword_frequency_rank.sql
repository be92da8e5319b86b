-- Top twenty (keyword, kind) of 2022-2024 with mean capped rank and 1/(mean+1).
WITH t AS (SELECT keywords, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles),
k AS (SELECT unnest(keywords, recursive := true) FROM t WHERE ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'),
g AS (SELECT value AS keyword, name AS kind, count(*) AS count,
             avg(CASE WHEN rank > 20 THEN 20 ELSE rank END) AS mean_rank
      FROM k WHERE value IS NOT NULL AND name IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY count DESC, keyword, kind) AS INT) AS position,
       keyword, kind, count, mean_rank, 1.0 / (mean_rank + 1) AS score
FROM g ORDER BY count DESC, keyword, kind LIMIT 20
