-- Quotes and failed quotes per shop and hour, without those received over 24 hours late.
SELECT country, date_trunc('hour', quoted_at) AS hour, count(DISTINCT quote_id) AS quotes,
  count(DISTINCT quote_id) FILTER (status <> 'OK') AS failed
FROM price_quotes WHERE received_at <= quoted_at + INTERVAL 24 HOURS GROUP BY 1, 2
