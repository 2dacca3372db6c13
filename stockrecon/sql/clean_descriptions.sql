SELECT article_id, regexp_replace(regexp_replace(coalesce(description, ''), '[^0-9A-Za-z ]', '', 'g'), '  +', ' ', 'g') AS description
FROM articles
