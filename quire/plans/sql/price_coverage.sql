-- Per country: rows, fresh rows (on or after 2024-10-17), failed lookups and null prices.
SELECT country, count(*) AS n_priced,
  count(*) FILTER (WHERE regexp_full_match(last_update, '\d{4}-\d{2}-\d{2}')
                   AND CAST(try_strptime(last_update, '%Y-%m-%d') AS DATE) >= DATE '2024-10-17') AS n_fresh,
  count(*) FILTER (WHERE price = 'unknown price') AS n_unknown,
  count(*) FILTER (WHERE price IS NULL) AS n_null
FROM prices GROUP BY country
