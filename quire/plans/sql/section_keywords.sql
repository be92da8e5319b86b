-- The ten most frequent keyword values of each section.
WITH k AS (SELECT section_name, unnest(keywords).value AS keyword FROM articles WHERE section_name IS NOT NULL),
c AS (SELECT section_name, keyword, count(*) AS n FROM k WHERE keyword IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY section_name ORDER BY n DESC, keyword) AS INT) AS position FROM c)
SELECT section_name, position, keyword, n FROM r WHERE position <= 10
