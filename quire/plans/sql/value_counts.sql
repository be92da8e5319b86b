-- Articles per section name, null included.
SELECT section_name, count(*) AS count FROM articles GROUP BY section_name
