-- Decimal amount and currency of each stored price text.
WITH a AS (SELECT isbn10, price, CASE
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '\$(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^\$([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'USD')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), 'CDN\$ (\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^CDN\$ ([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'CAD')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '£(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^£([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'GBP')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '(\d+),(\d{2}) €') THEN struct_pack(amount := TRY_CAST(regexp_extract(trim(replace(price, chr(160), ' ')), '^(\d+),', 1) || '.' || regexp_extract(trim(replace(price, chr(160), ' ')), ',(\d{2}) ', 1) AS DECIMAL(12,2)), currency := 'EUR')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '¥(\d{1,3}(,\d{3})+|\d+)') THEN struct_pack(amount := TRY_CAST(replace(substr(trim(replace(price, chr(160), ' ')), 2), ',', '') AS DECIMAL(12,2)), currency := 'JPY')
  END AS p FROM prices)
SELECT isbn10, price, p.amount AS amount, CASE WHEN p.amount IS NOT NULL THEN p.currency END AS currency FROM a
