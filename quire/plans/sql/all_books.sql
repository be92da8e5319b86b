-- Every book-at-rank: count, first date parts, first description and image, sorted lists.
WITH e AS (SELECT published_date, list_id, list_name, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d, unnest(books, recursive := true) FROM book_lists)
SELECT author, title, publisher, primary_isbn10, primary_isbn13, rank, count(*) AS count,
  CAST(year(min(d)) AS INT) AS year, CAST(month(min(d)) AS INT) AS month, CAST(day(min(d)) AS INT) AS day,
  CAST(strftime(min(d), '%U') AS INT) AS week,
  arg_min(description, (d, list_id, rank, description)) FILTER (WHERE description IS NOT NULL) AS description,
  arg_min(book_image, (d, list_id, rank, book_image)) FILTER (WHERE book_image IS NOT NULL) AS book_image,
  coalesce(list_sort(list_distinct(list(list_id))), []) AS list_ids,
  coalesce(list_sort(list_distinct(list(list_name))), []) AS list_names
FROM e GROUP BY author, title, publisher, primary_isbn10, primary_isbn13, rank
