-- Every listed ISBN-10 with its stored price and country.
WITH listed AS (SELECT DISTINCT i AS isbn10 FROM (SELECT unnest(books).primary_isbn10 AS i FROM book_lists) WHERE i IS NOT NULL)
SELECT l.isbn10, p.price, p.country FROM listed l LEFT JOIN prices p USING (isbn10)
