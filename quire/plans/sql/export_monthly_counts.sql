-- Articles per UTC month over the whole archive as JSON records.
WITH t AS (SELECT (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles)
SELECT '{"year":' || year(ts) || ',"month":' || month(ts) || ',"count":' || count(*) || '}' AS record
FROM t WHERE ts IS NOT NULL GROUP BY year(ts), month(ts)
