-- Price range of each book and shop over the 30 days up to each day with a quote.
WITH a AS (SELECT DISTINCT quote_id, isbn10, country, quoted_at::DATE AS day, CASE
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '\$(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^\$([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'USD')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), 'CDN\$ (\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^CDN\$ ([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'CAD')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '£(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^£([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'GBP')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '(\d+),(\d{2}) €') THEN struct_pack(amount := TRY_CAST(regexp_extract(trim(replace(price, chr(160), ' ')), '^(\d+),', 1) || '.' || regexp_extract(trim(replace(price, chr(160), ' ')), ',(\d{2}) ', 1) AS DECIMAL(12,2)), currency := 'EUR')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '¥(\d{1,3}(,\d{3})+|\d+)') THEN struct_pack(amount := TRY_CAST(replace(substr(trim(replace(price, chr(160), ' ')), 2), ',', '') AS DECIMAL(12,2)), currency := 'JPY')
  END AS p FROM price_quotes WHERE status = 'OK'),
q AS (SELECT *, p.currency AS currency, p.amount AS amount FROM a WHERE p.amount IS NOT NULL),
d AS (SELECT DISTINCT isbn10, country, currency, day FROM q)
SELECT d.isbn10, d.country, d.currency, d.day, count(*) AS quotes, min(q.amount) AS lowest, max(q.amount) AS highest,
  sum(q.amount)::DOUBLE / count(*) AS mean
FROM d JOIN q ON q.isbn10 = d.isbn10 AND q.country = d.country AND q.currency = d.currency AND q.day BETWEEN d.day - 29 AND d.day
GROUP BY ALL
