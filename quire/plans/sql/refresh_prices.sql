-- One refresh pass as of 2025-01-15: due ISBNs take their latest US quote before 2025-01-16.
WITH listed AS (SELECT DISTINCT i AS isbn10 FROM (SELECT unnest(books).primary_isbn10 AS i FROM book_lists) WHERE i IS NOT NULL), fresh AS (SELECT DISTINCT isbn10 FROM prices WHERE country = 'US' AND regexp_full_match(last_update, '\d{4}-\d{2}-\d{2}') AND CAST(try_strptime(last_update, '%Y-%m-%d') AS DATE) >= DATE '2024-10-17'),
due AS (SELECT isbn10 FROM listed WHERE isbn10 NOT IN (SELECT isbn10 FROM fresh)),
q AS (SELECT isbn10, arg_max((price, quoted_at AT TIME ZONE 'UTC'), (quoted_at, quote_id)) AS w
      FROM price_quotes WHERE country = 'US' AND quoted_at < TIMESTAMPTZ '2025-01-16 00:00:00+00'
        AND isbn10 IN (SELECT isbn10 FROM due) GROUP BY isbn10),
upd AS (SELECT isbn10, w[1] AS price, 'US' AS country, strftime(w[2], '%Y-%m-%d') AS last_update FROM q)
SELECT * FROM upd
UNION ALL
SELECT isbn10, price, country, last_update FROM prices WHERE isbn10 NOT IN (SELECT isbn10 FROM upd)
