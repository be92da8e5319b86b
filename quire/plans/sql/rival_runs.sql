-- Pairs of an author's books whose unbroken runs on one list share four snapshots or more.
WITH e AS (SELECT list_id, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d, unnest(books) AS b FROM book_lists),
snaps AS (SELECT list_id, d, row_number() OVER (PARTITION BY list_id ORDER BY d) AS snap
  FROM (SELECT DISTINCT list_id, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d FROM book_lists) WHERE d IS NOT NULL),
w AS (SELECT DISTINCT list_id, d, snap, b.primary_isbn13 AS isbn FROM e JOIN snaps USING (list_id, d) WHERE b.primary_isbn13 IS NOT NULL),
r AS (SELECT *, snap - row_number() OVER (PARTITION BY list_id, isbn ORDER BY snap) AS run FROM w),
a AS (SELECT DISTINCT b.primary_isbn13 AS isbn, regexp_replace(b.author, '^\s+|\s+$', '', 'g') AS author FROM e WHERE b.author IS NOT NULL)
SELECT a.author, x.list_id, x.isbn AS isbn13_a, y.isbn AS isbn13_b, min(x.d) AS from_date, max(x.d) AS to_date, count(*) AS weeks
FROM r x JOIN r y ON x.list_id = y.list_id AND x.snap = y.snap AND x.isbn < y.isbn
JOIN a ON a.isbn = x.isbn JOIN a b ON b.isbn = y.isbn AND b.author = a.author
GROUP BY a.author, x.list_id, x.isbn, y.isbn, x.run, y.run HAVING count(*) >= 4
