-- Successful quotes per (ISBN-10, country), each quote id once.
WITH q AS (SELECT DISTINCT ON (quote_id) *, (CASE
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '\$(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^\$([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'USD')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), 'CDN\$ (\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^CDN\$ ([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'CAD')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '£(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^£([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'GBP')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '(\d+),(\d{2}) €') THEN struct_pack(amount := TRY_CAST(regexp_extract(trim(replace(price, chr(160), ' ')), '^(\d+),', 1) || '.' || regexp_extract(trim(replace(price, chr(160), ' ')), ',(\d{2}) ', 1) AS DECIMAL(12,2)), currency := 'EUR')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '¥(\d{1,3}(,\d{3})+|\d+)') THEN struct_pack(amount := TRY_CAST(replace(substr(trim(replace(price, chr(160), ' ')), 2), ',', '') AS DECIMAL(12,2)), currency := 'JPY')
  END).amount AS amount
           FROM price_quotes WHERE status = 'OK')
SELECT isbn10, country, count(*) AS n_quotes,
  min(quoted_at) AT TIME ZONE 'UTC' AS first_quoted_at, max(quoted_at) AT TIME ZONE 'UTC' AS last_quoted_at,
  min(amount) AS min_amount, max(amount) AS max_amount, arg_max(price, (quoted_at, quote_id)) AS last_price
FROM q GROUP BY isbn10, country
