-- Stored snapshots per list identity.
SELECT list_id, list_name, list_name_encoded, display_name, count(*) AS count FROM book_lists GROUP BY ALL
