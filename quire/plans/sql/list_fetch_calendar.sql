-- Sundays from 2022-07-01 to 2024-09-10 with their number of stored lists.
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2022-07-01', DATE '2024-09-10', INTERVAL 1 DAY)) AS DATE) AS d),
s AS (SELECT DISTINCT list_id, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d FROM book_lists)
SELECT days.d AS published_date, count(s.list_id) AS lists_stored, count(s.list_id) = 0 AS to_fetch
FROM days LEFT JOIN s USING (d) WHERE dayofweek(days.d) = 0 GROUP BY days.d
