-- Ten authors with most distinct ISBN-13s on the lists in 2015-2024, with mean 1/(rank+1).
WITH e AS (SELECT published_date, list_id, list_name, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d, unnest(books, recursive := true) FROM book_lists),
g AS (SELECT author, count(DISTINCT primary_isbn13) AS total, avg(1.0 / (rank + 1)) AS score
      FROM e WHERE d >= DATE '2015-01-01' AND d < DATE '2025-01-01'
        AND author IS NOT NULL AND primary_isbn13 IS NOT NULL AND rank IS NOT NULL
      GROUP BY author)
SELECT CAST(row_number() OVER (ORDER BY total DESC, author) AS INT) AS position, author, total, score
FROM g ORDER BY total DESC, author LIMIT 10
