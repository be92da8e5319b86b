-- Articles by section, desk and year with every subtotal.
WITH t AS (SELECT section_name, news_desk, CAST(year((CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC') AS INT) AS year FROM articles)
SELECT section_name, news_desk, year, grouping(section_name) = 1 AS all_sections, grouping(news_desk) = 1 AS all_desks,
  grouping(year) = 1 AS all_years, count(*) AS articles
FROM t GROUP BY CUBE (section_name, news_desk, year)
