-- Article length by section and UTC month, one copy (least word count) per article id.
WITH t AS (SELECT article_id, section_name, word_count, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles),
one AS (SELECT * FROM (
          SELECT *, row_number() OVER (PARTITION BY article_id
                      ORDER BY word_count IS NULL, word_count, section_name NULLS FIRST, ts) AS rn
          FROM t WHERE ts IS NOT NULL) WHERE rn = 1)
SELECT section_name, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month,
       count(*) AS n_articles, CAST(sum(word_count) AS BIGINT) AS words,
       avg(word_count) AS mean_words, max(word_count) AS max_words
FROM one GROUP BY ALL
