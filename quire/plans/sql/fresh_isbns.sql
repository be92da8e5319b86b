-- ISBN-10s with a US price updated on or after 2024-10-17.
SELECT DISTINCT isbn10 FROM prices WHERE country = 'US' AND regexp_full_match(last_update, '\d{4}-\d{2}-\d{2}') AND CAST(try_strptime(last_update, '%Y-%m-%d') AS DATE) >= DATE '2024-10-17'
