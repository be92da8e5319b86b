-- Entries per (year, publisher) and their share of the year's entries.
WITH e AS (SELECT * FROM (SELECT published_date, list_id, list_name, CASE WHEN regexp_full_match(published_date, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(published_date, '%Y-%m-%d') AS DATE) END AS d, unnest(books, recursive := true) FROM book_lists) WHERE d IS NOT NULL),
c AS (SELECT CAST(year(d) AS INT) AS year, publisher, count(*) AS entries FROM e GROUP BY ALL)
SELECT year, publisher, entries, entries / sum(entries) OVER (PARTITION BY year) AS share FROM c
