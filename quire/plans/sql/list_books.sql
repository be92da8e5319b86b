-- Book-at-rank groups of 2020-01-05 to 2024-12-31, all lists, with last image fields and link.
WITH e AS (SELECT * FROM (SELECT published_date, list_id, list_name, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d, unnest(books, recursive := true) FROM book_lists) WHERE d >= DATE '2020-01-05' AND d < DATE '2025-01-01')
SELECT author, title, publisher, primary_isbn10, primary_isbn13, rank, count(*) AS count,
  CAST(year(min(d)) AS INT) AS year, CAST(month(min(d)) AS INT) AS month, CAST(day(min(d)) AS INT) AS day,
  CAST(strftime(min(d), '%U') AS INT) AS week,
  arg_min(description, (d, list_id, rank, description)) FILTER (WHERE description IS NOT NULL) AS description,
  arg_min(book_image, (-epoch(d), -list_id, -rank, book_image)) FILTER (WHERE book_image IS NOT NULL) AS book_image,
  coalesce(list_sort(list_distinct(list(list_id))), []) AS list_ids,
  coalesce(list_sort(list_distinct(list(list_name))), []) AS list_names,
  arg_min(book_image_width, (-epoch(d), -list_id, -rank, book_image_width)) FILTER (WHERE book_image_width IS NOT NULL) AS book_image_width,
  arg_min(book_image_height, (-epoch(d), -list_id, -rank, book_image_height)) FILTER (WHERE book_image_height IS NOT NULL) AS book_image_height,
  arg_min(amazon_product_url, (-epoch(d), -list_id, -rank, amazon_product_url)) FILTER (WHERE amazon_product_url IS NOT NULL) AS amazon_product_url
FROM e GROUP BY author, title, publisher, primary_isbn10, primary_isbn13, rank
