-- Fifty ISBN-10s with most entries in 2015-2024, first author/title/description,
-- last image and link, mean 1/(rank+1) and stored price.
WITH e AS (SELECT * FROM (SELECT published_date, list_id, list_name, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d, unnest(books, recursive := true) FROM book_lists) WHERE d >= DATE '2015-01-01' AND d < DATE '2025-01-01' AND primary_isbn10 IS NOT NULL),
g AS (SELECT primary_isbn10 AS isbn10,
        arg_min(author, (d, list_id, rank, author)) FILTER (WHERE author IS NOT NULL) AS author,
        arg_min(title, (d, list_id, rank, title)) FILTER (WHERE title IS NOT NULL) AS title,
        arg_min(description, (d, list_id, rank, description)) FILTER (WHERE description IS NOT NULL) AS description,
        arg_min(book_image, (-epoch(d), -list_id, -rank, book_image)) FILTER (WHERE book_image IS NOT NULL) AS book_image,
        arg_min(amazon_product_url, (-epoch(d), -list_id, -rank, amazon_product_url)) FILTER (WHERE amazon_product_url IS NOT NULL) AS amazon_product_url,
        count(*) AS total, avg(1.0 / (rank + 1)) AS score
      FROM e GROUP BY primary_isbn10 ORDER BY total DESC, isbn10 LIMIT 50)
SELECT g.*, p.price FROM g LEFT JOIN prices p USING (isbn10)
