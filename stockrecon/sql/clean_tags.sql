SELECT article_id, regexp_replace(regexp_replace(coalesce(tags_raw, ''), '[^0-9A-Za-z,]', ',', 'g'), ',,+', ',', 'g') AS tags
FROM articles
