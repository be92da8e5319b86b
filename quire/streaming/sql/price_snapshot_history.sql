-- Changes of each ISBN-10's price text between the daily snapshots of the price table.
WITH days AS (SELECT DISTINCT isbn10, CAST(received_at AS DATE) AS d FROM price_quotes),
state AS (SELECT days.isbn10, days.d, q.price, q.country, strftime(q.quoted_at, '%Y-%m-%d') AS last_update
  FROM days JOIN price_quotes q ON q.isbn10 = days.isbn10 AND CAST(q.received_at AS DATE) <= days.d
  QUALIFY row_number() OVER (PARTITION BY days.isbn10, days.d ORDER BY q.quoted_at DESC, q.quote_id DESC) = 1),
s AS (SELECT * FROM state UNION ALL SELECT isbn10, NULL, price, NULL, NULL FROM prices),
c AS (SELECT *, lag(price) OVER (PARTITION BY isbn10 ORDER BY d NULLS FIRST) AS old_price FROM s)
SELECT isbn10, row_number() OVER (PARTITION BY isbn10 ORDER BY d) AS change_no, d AS snapshot_date,
       old_price, price AS new_price, country, last_update
FROM c WHERE d IS NOT NULL AND price IS DISTINCT FROM old_price
