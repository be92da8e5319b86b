-- Distinct lists, list weeks and ISBN-13s per author.
WITH e AS (SELECT published_date, list_id, list_name, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d, unnest(books, recursive := true) FROM book_lists)
SELECT author, count(DISTINCT list_id) AS n_lists, count(DISTINCT (list_id, published_date)) AS n_weeks,
       count(DISTINCT primary_isbn13) AS n_books
FROM e WHERE author IS NOT NULL GROUP BY author
