-- Every 7th day between a list's first and last date with no snapshot.
WITH s AS (SELECT DISTINCT list_id, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d FROM book_lists),
p AS (SELECT * FROM s WHERE d IS NOT NULL),
span AS (SELECT list_id, min(d) AS lo, max(d) AS hi FROM p GROUP BY list_id),
ex AS (SELECT list_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS d FROM span)
SELECT list_id, d AS published_date FROM ex
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.list_id = ex.list_id AND p.d = ex.d)
