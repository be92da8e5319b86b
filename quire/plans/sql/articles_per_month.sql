-- Articles per UTC month of 2022-2024, labelled YYYY/MM.
WITH t AS (SELECT (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles)
SELECT strftime(ts, '%Y/%m') AS year_month, CAST(year(ts) AS INT) AS year,
       CAST(month(ts) AS INT) AS month, count(*) AS count
FROM t WHERE ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
GROUP BY ALL
