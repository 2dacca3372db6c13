WITH sp AS (SELECT p.shop_id, m.meta_value AS sku, m.meta_id FROM posts p JOIN postmeta m ON p.shop_id = m.shop_id WHERE p.post_type = 'product' AND m.meta_key = '_sku')
SELECT 'id' AS kind, CAST(shop_id AS VARCHAR) AS value, count(*) AS n, arg_max(sku, meta_id) AS sku
FROM sp GROUP BY shop_id HAVING count(*) >= 2
UNION ALL
SELECT 'sku', sku, count(DISTINCT shop_id), sku FROM sp WHERE sku IS NOT NULL AND sku <> ''
GROUP BY sku HAVING count(DISTINCT shop_id) >= 2
