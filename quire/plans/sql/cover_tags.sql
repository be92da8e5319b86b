-- Linked cover tag of each listed ISBN-10 from its last entry.
WITH e AS (SELECT * FROM (SELECT published_date, list_id, list_name, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d, unnest(books, recursive := true) FROM book_lists) WHERE primary_isbn10 IS NOT NULL),
last AS (SELECT primary_isbn10 AS isbn10,
           arg_min((amazon_product_url, book_image, description),
                   (-epoch(d), -list_id, -rank, amazon_product_url, book_image, description)) AS x
         FROM e GROUP BY primary_isbn10)
SELECT isbn10, '<a href="' || coalesce(x[1], 'None') || '" target="_blank"><img src="' || coalesce(x[2], 'None')
  || '" style="height: 50px; width: 33px;" alt="'
  || coalesce(replace(replace(replace(replace(replace(x[3], '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#x27;'), '')
  || '"/></a>' AS tag
FROM last
