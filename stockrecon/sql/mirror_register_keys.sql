WITH sp AS (SELECT p.shop_id, m.meta_value AS sku, m.meta_id FROM posts p JOIN postmeta m ON p.shop_id = m.shop_id WHERE p.post_type = 'product' AND m.meta_key = '_sku'),
cur AS (SELECT shop_id, arg_max(sku, meta_id) AS sku FROM sp GROUP BY shop_id)
SELECT shop_id, sku, qty, price FROM mirror
UNION ALL
SELECT shop_id, sku, NULL, NULL FROM cur WHERE shop_id NOT IN (SELECT shop_id FROM mirror WHERE shop_id IS NOT NULL)
