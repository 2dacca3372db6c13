SELECT p.shop_id, p.post_type, p.post_status, m.meta_id, m.meta_key, m.meta_value
FROM posts p LEFT JOIN postmeta m ON p.shop_id = m.shop_id
