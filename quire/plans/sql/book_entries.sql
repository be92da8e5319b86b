-- One row per list entry.
SELECT published_date, bestsellers_date, list_id, list_name, display_name,
       unnest(books, recursive := true) FROM book_lists
