-- Months from 2022-01 to 2024-12 with no article at a UTC time inside them.
WITH t AS (SELECT (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles),
m AS (SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month
      FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) r(d))
SELECT year, month FROM m
WHERE NOT EXISTS (SELECT 1 FROM t WHERE year(ts) = m.year AND month(ts) = m.month)
