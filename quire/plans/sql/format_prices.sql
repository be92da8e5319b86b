-- Successful quotes with their amount formatted for their country.
WITH a AS (SELECT quote_id, country, (CASE
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '\$(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^\$([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'USD')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), 'CDN\$ (\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^CDN\$ ([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'CAD')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '£(\d{1,3}(,\d{3})+|\d+)(\.\d{2})?') THEN struct_pack(amount := TRY_CAST(replace(regexp_extract(trim(replace(price, chr(160), ' ')), '^£([\d,]+)', 1), ',', '') || coalesce(nullif(regexp_extract(trim(replace(price, chr(160), ' ')), '(\.\d{2})$', 1), ''), '.00') AS DECIMAL(12,2)), currency := 'GBP')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '(\d+),(\d{2}) €') THEN struct_pack(amount := TRY_CAST(regexp_extract(trim(replace(price, chr(160), ' ')), '^(\d+),', 1) || '.' || regexp_extract(trim(replace(price, chr(160), ' ')), ',(\d{2}) ', 1) AS DECIMAL(12,2)), currency := 'EUR')
    WHEN regexp_full_match(trim(replace(price, chr(160), ' ')), '¥(\d{1,3}(,\d{3})+|\d+)') THEN struct_pack(amount := TRY_CAST(replace(substr(trim(replace(price, chr(160), ' ')), 2), ',', '') AS DECIMAL(12,2)), currency := 'JPY')
  END).amount AS amount FROM price_quotes WHERE status = 'OK')
SELECT quote_id, country, amount,
  CASE WHEN amount IS NULL THEN 'unknown price'
       WHEN country IN ('FR', 'DE', 'IT') THEN CAST(CAST(floor(amount) AS BIGINT) AS VARCHAR) || ',' || lpad(CAST(CAST(round(amount * 100) AS BIGINT) % 100 AS VARCHAR), 2, '0') || ' €'
       WHEN country = 'JP' THEN '¥' || CAST(CAST(floor(amount) AS BIGINT) AS VARCHAR) || '.' || lpad(CAST(CAST(round(amount * 100) AS BIGINT) % 100 AS VARCHAR), 2, '0')
       WHEN country = 'UK' THEN '£' || CAST(CAST(floor(amount) AS BIGINT) AS VARCHAR) || '.' || lpad(CAST(CAST(round(amount * 100) AS BIGINT) % 100 AS VARCHAR), 2, '0')
       WHEN country = 'US' THEN '$' || CAST(CAST(floor(amount) AS BIGINT) AS VARCHAR) || '.' || lpad(CAST(CAST(round(amount * 100) AS BIGINT) % 100 AS VARCHAR), 2, '0')
       ELSE 'unknown price' END AS formatted
FROM a
