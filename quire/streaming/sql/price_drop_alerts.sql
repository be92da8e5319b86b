-- Quotes at most 0.9 times the lowest amount among those received before them and made up to 30 days before them.
WITH q AS (SELECT DISTINCT * FROM price_quotes WHERE status = 'OK'),
a AS (SELECT *, CASE
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '\$(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^\$([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'USD')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), 'CDN\$ (\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^CDN\$ ([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'CAD')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '£(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^£([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'GBP')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '(\d+),(\d{2}) €') THEN struct_pack(amount := TRY_CAST(regexp_extract(trim(replace(price, chr(160), ' ')), '^(\d+),', 1) || '.' || regexp_extract(trim(replace(price, chr(160), ' ')), ',(\d{2}) ', 1) AS DECIMAL(12,2)), currency := 'EUR')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '¥(\d{1,3}(,\d{3})+|\d+)') THEN struct_pack(amount := TRY_CAST(replace(substr(trim(replace(price, chr(160), ' ')), 2), ',', '') AS DECIMAL(12,2)), currency := 'JPY')
  END AS p FROM q),
n AS (SELECT quote_id, isbn10, country, p.currency AS currency, p.amount AS amount, quoted_at, received_at,
    row_number() OVER (PARTITION BY isbn10, country, p.currency ORDER BY received_at, quote_id) AS place
  FROM a WHERE p.amount IS NOT NULL)
SELECT n.quote_id, n.isbn10, n.country, n.currency, n.amount,
  min(o.amount) FILTER (o.quoted_at >= n.quoted_at - INTERVAL 720 HOURS) AS lowest, n.quoted_at, n.received_at
FROM n JOIN n o ON n.isbn10 = o.isbn10 AND n.country = o.country AND n.currency = o.currency AND o.place < n.place
GROUP BY ALL HAVING max(o.quoted_at) <= n.quoted_at AND n.amount * 10 <= lowest * 9
