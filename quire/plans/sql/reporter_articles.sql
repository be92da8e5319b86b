-- Articles, sections and publication span of each reporter named in the bylines.
WITH b AS (SELECT article_id, section_name, (CASE WHEN regexp_full_match(pub_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}') THEN try_strptime(pub_date, '%Y-%m-%dT%H:%M:%S%z') END) AT TIME ZONE 'UTC' AS ts,
  CASE WHEN json_valid(byline) THEN CAST(byline AS JSON) END AS j FROM articles),
p AS (SELECT * EXCLUDE j, unnest(json_extract(j, '$.person[*]')) AS person FROM b WHERE json_type(j, '$.person') = 'ARRAY'),
n AS (SELECT *, json_extract_string(person, '$.firstname') AS firstname, json_extract_string(person, '$.lastname') AS lastname FROM p)
SELECT firstname, lastname, count(DISTINCT article_id) AS articles, count(DISTINCT section_name) AS sections,
       min(ts) AS first_published, max(ts) AS last_published
FROM n WHERE firstname IS NOT NULL OR lastname IS NOT NULL GROUP BY firstname, lastname
