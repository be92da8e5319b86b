-- Listed ISBN-10s with no fresh US price, with the US shop URL.
WITH listed AS (SELECT DISTINCT i AS isbn10 FROM (SELECT unnest(books).primary_isbn10 AS i FROM book_lists) WHERE i IS NOT NULL), fresh AS (SELECT DISTINCT isbn10 FROM prices WHERE country = 'US' AND regexp_full_match(last_update, '\d{4}-\d{2}-\d{2}') AND CAST(try_strptime(last_update, '%Y-%m-%d') AS DATE) >= DATE '2024-10-17')
SELECT isbn10, 'https://www.amazon.com/dp/' || isbn10 AS product_url
FROM listed WHERE isbn10 NOT IN (SELECT isbn10 FROM fresh)
