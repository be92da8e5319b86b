-- Distinct non-null primary ISBN-10s of all entries.
SELECT DISTINCT i AS isbn10 FROM (SELECT unnest(books).primary_isbn10 AS i FROM book_lists) WHERE i IS NOT NULL
