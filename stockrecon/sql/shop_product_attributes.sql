WITH pm AS (SELECT shop_id, meta_key, arg_max(meta_value, meta_id) AS v FROM postmeta GROUP BY shop_id, meta_key),
ns AS (SELECT shop_id, count(*) AS n FROM postmeta WHERE meta_key = '_sku' GROUP BY shop_id)
SELECT p.shop_id, p.post_status,
  (SELECT v FROM pm WHERE pm.shop_id = p.shop_id AND meta_key = '_sku') AS sku,
  (SELECT v FROM pm WHERE pm.shop_id = p.shop_id AND meta_key = '_regular_price') AS regular_price,
  (SELECT v FROM pm WHERE pm.shop_id = p.shop_id AND meta_key = '_price') AS price,
  (SELECT v FROM pm WHERE pm.shop_id = p.shop_id AND meta_key = '_stock') AS stock,
  (SELECT v FROM pm WHERE pm.shop_id = p.shop_id AND meta_key = '_stock_status') AS stock_status,
  coalesce((SELECT n FROM ns WHERE ns.shop_id = p.shop_id), 0) AS n_skus
FROM posts p WHERE p.post_type = 'product'
