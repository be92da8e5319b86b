-- Articles with the keyword "Elections and Governance" from October 2023 to March 2024.
WITH t AS (SELECT *, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts FROM articles)
SELECT article_id, ts AS published, headline.main AS headline, section_name, abstract, web_url FROM t
WHERE ts >= TIMESTAMP '2023-10-01' AND ts < TIMESTAMP '2024-04-01'
  AND len(list_filter(keywords, lambda k: k.value = 'Elections and Governance')) > 0
