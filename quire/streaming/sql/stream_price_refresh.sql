-- Price table after every quote: each quoted ISBN-10 takes its latest quote (ties to larger id).
WITH q AS (SELECT isbn10, arg_max((price, country, quoted_at AT TIME ZONE 'UTC'), (quoted_at, quote_id)) AS w
           FROM price_quotes GROUP BY isbn10),
upd AS (SELECT isbn10, w[1] AS price, w[2] AS country, strftime(w[3], '%Y-%m-%d') AS last_update FROM q)
SELECT * FROM upd
UNION ALL
SELECT isbn10, price, country, last_update FROM prices WHERE isbn10 NOT IN (SELECT isbn10 FROM upd)
