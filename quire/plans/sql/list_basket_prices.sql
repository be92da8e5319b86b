-- Total US price of each list's books on each publication date, from the quotes known by then.
WITH l AS (SELECT list_id, books, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d FROM book_lists),
weeks AS (SELECT DISTINCT list_id, d FROM l WHERE d IS NOT NULL),
e AS (SELECT DISTINCT list_id, d, b.primary_isbn10 AS isbn10 FROM (SELECT list_id, d, unnest(books) AS b FROM l) WHERE b.primary_isbn10 IS NOT NULL),
k AS (SELECT e.list_id, e.d, e.isbn10, trim(replace(q.price, chr(160), ' ')) AS t
  FROM e LEFT JOIN price_quotes q ON q.isbn10 = e.isbn10 AND q.country = 'US' AND q.status = 'OK' AND q.quoted_at < e.d + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY e.list_id, e.d, e.isbn10 ORDER BY q.quoted_at DESC NULLS LAST, q.quote_id DESC) = 1),
p AS (SELECT *, CASE WHEN regexp_full_match(t, '\$(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN TRY_CAST(regexp_replace(t, '[$,]', '', 'g') AS DECIMAL(12,2)) END AS amount FROM k)
SELECT w.list_id, w.d AS published_date, count(p.isbn10) AS books, count(p.amount) AS priced, CAST(sum(p.amount) AS DECIMAL(22,2)) AS total
FROM weeks w LEFT JOIN p ON p.list_id = w.list_id AND p.d = w.d GROUP BY w.list_id, w.d
