SELECT p.shop_id, p.post_status, m.meta_key, m.meta_value, m.meta_id
FROM posts p JOIN postmeta m ON p.shop_id = m.shop_id WHERE p.post_type = 'product' AND m.meta_key = '_sku'
