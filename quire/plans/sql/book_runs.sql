-- Weeks, span, best rank and longest run of consecutive snapshots per (list, ISBN-13).
WITH snaps AS (SELECT list_id, d, row_number() OVER (PARTITION BY list_id ORDER BY d) AS snap
               FROM (SELECT DISTINCT list_id, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d FROM book_lists) WHERE d IS NOT NULL),
e AS (SELECT list_id, d, primary_isbn13, min(rank) AS rank FROM (SELECT published_date, list_id, list_name, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d, unnest(books, recursive := true) FROM book_lists)
      WHERE d IS NOT NULL AND primary_isbn13 IS NOT NULL GROUP BY ALL),
n AS (SELECT e.*, snap - row_number() OVER (PARTITION BY e.list_id, primary_isbn13 ORDER BY snap) AS island
      FROM e JOIN snaps USING (list_id, d)),
runs AS (SELECT list_id, primary_isbn13, island, count(*) AS run FROM n GROUP BY ALL)
SELECT list_id, primary_isbn13, count(*) AS weeks, min(d) AS first_date, max(d) AS last_date,
       min(rank) AS best_rank,
       (SELECT CAST(max(run) AS INT) FROM runs r WHERE r.list_id = n.list_id AND r.primary_isbn13 = n.primary_isbn13) AS longest_run
FROM n GROUP BY list_id, primary_isbn13
