-- The cheapest current offer of every listed book in each currency.
WITH listed AS (SELECT DISTINCT b.primary_isbn10 AS isbn10 FROM (SELECT unnest(books) AS b FROM book_lists)),
q AS (SELECT isbn10, country, price, quoted_at, trim(replace(price, chr(160), ' ')) AS t FROM price_quotes
  WHERE status = 'OK' AND isbn10 IN (SELECT isbn10 FROM listed WHERE isbn10 IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY isbn10, country ORDER BY quoted_at DESC, quote_id DESC) = 1),
o AS (SELECT *, CASE
    WHEN regexp_full_match(t, '(\$|CDN\$ |£)(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?|¥(\d{1,3}(,\d{3})+|\d+)') THEN TRY_CAST(regexp_replace(t, '[^0-9.]', '', 'g') AS DECIMAL(12,2))
    WHEN regexp_full_match(t, '\d+,\d{2} €') THEN TRY_CAST(replace(regexp_extract(t, '[\d,]+'), ',', '.') AS DECIMAL(12,2)) END AS amount,
  CASE left(t, 1) WHEN '$' THEN 'USD' WHEN 'C' THEN 'CAD' WHEN '£' THEN 'GBP' WHEN '¥' THEN 'JPY' ELSE 'EUR' END AS currency FROM q)
SELECT isbn10, currency, country, amount, price, quoted_at, count(*) OVER (PARTITION BY isbn10, currency) AS shops
FROM o WHERE amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY isbn10, currency ORDER BY amount, country) = 1
