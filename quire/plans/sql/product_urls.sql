-- Shop URL of each stored price row.
SELECT isbn10, country, CASE country WHEN 'FR' THEN 'https://www.amazon.fr' WHEN 'IT' THEN 'https://www.amazon.it'
  WHEN 'DE' THEN 'https://www.amazon.de' WHEN 'JP' THEN 'https://www.amazon.co.jp'
  WHEN 'UK' THEN 'https://www.amazon.co.uk' WHEN 'US' THEN 'https://www.amazon.com'
  ELSE 'https://www.amazon.fr' END || '/dp/' || isbn10 AS product_url
FROM prices
