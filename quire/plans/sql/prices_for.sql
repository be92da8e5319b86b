-- Stored price of every ISBN-10 that reached rank 1.
WITH e AS (SELECT unnest(books, recursive := true) FROM book_lists)
SELECT isbn10, price FROM prices
WHERE isbn10 IN (SELECT primary_isbn10 FROM e WHERE rank = 1 AND primary_isbn10 IS NOT NULL)
