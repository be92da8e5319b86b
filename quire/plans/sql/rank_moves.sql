-- Each book's rank against the list's previous stored snapshot.
WITH snaps AS (SELECT list_id, d, lag(d) OVER (PARTITION BY list_id ORDER BY d) AS prev_d
               FROM (SELECT DISTINCT list_id, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d FROM book_lists) WHERE d IS NOT NULL),
e AS (SELECT list_id, d, primary_isbn13, min(rank) AS rank, min(rank_last_week) AS reported_last FROM (SELECT published_date, list_id, list_name, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d, unnest(books, recursive := true) FROM book_lists)
      WHERE d IS NOT NULL AND primary_isbn13 IS NOT NULL GROUP BY ALL)
SELECT e.list_id, e.d AS published_date, e.primary_isbn13, e.rank, e.reported_last, s.prev_d AS prev_date,
       p.rank AS prev_rank, p.rank - e.rank AS change, e.reported_last = coalesce(p.rank, 0) AS consistent
FROM e JOIN snaps s USING (list_id, d)
LEFT JOIN e p ON p.list_id = e.list_id AND p.d = s.prev_d AND p.primary_isbn13 = e.primary_isbn13
