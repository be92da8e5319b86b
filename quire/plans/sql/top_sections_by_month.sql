-- Monthly counts of the ten sections with most articles in 2022-2024.
WITH t AS (SELECT section_name, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles),
p AS (SELECT * FROM t WHERE ts >= TIMESTAMP '2022-01-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00' AND section_name IS NOT NULL),
best AS (SELECT section_name, CAST(row_number() OVER (ORDER BY count(*) DESC, section_name) AS INT) AS section_rank
         FROM p GROUP BY section_name ORDER BY count(*) DESC, section_name LIMIT 10)
SELECT p.section_name, best.section_rank, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       count(*) AS count
FROM p JOIN best USING (section_name)
GROUP BY ALL
