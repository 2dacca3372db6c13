WITH sp AS (SELECT p.shop_id, m.meta_value AS sku, m.meta_id FROM posts p JOIN postmeta m ON p.shop_id = m.shop_id WHERE p.post_type = 'product' AND m.meta_key = '_sku')
SELECT shop_id, sku, meta_id FROM sp WHERE shop_id NOT IN (SELECT shop_id FROM mirror WHERE shop_id IS NOT NULL)
