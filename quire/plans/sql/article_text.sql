-- Model input text of every article row: headline, one space, lead paragraph.
SELECT article_id, section_name, headline.main || ' ' || lead_paragraph AS text FROM articles
