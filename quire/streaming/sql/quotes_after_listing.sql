-- Quotes received less than seven days after a list's date, for each book on the list.
WITH l AS (SELECT DISTINCT list_id, published_date::DATE AS published_date, b.primary_isbn10 AS isbn10
  FROM (SELECT *, unnest(books) AS b FROM book_lists WHERE regexp_full_match(published_date, '\d{4}-\d\d-\d\d')))
SELECT DISTINCT list_id, published_date, isbn10, quote_id, country, price, status, received_at
FROM l JOIN price_quotes USING (isbn10)
WHERE received_at >= published_date AND received_at < published_date + INTERVAL 7 DAYS
