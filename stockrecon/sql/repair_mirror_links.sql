WITH current AS (SELECT shop_id, meta_value AS sku FROM postmeta WHERE meta_key = '_sku'
                 QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY meta_id DESC) = 1),
product AS (SELECT sku, min(shop_id) AS shop_id FROM current WHERE shop_id IN (SELECT shop_id FROM posts WHERE post_type = 'product') AND sku <> ''
            GROUP BY sku HAVING count(*) = 1),
link AS (SELECT * FROM product WHERE shop_id NOT IN (SELECT shop_id FROM mirror WHERE shop_id IS NOT NULL)
         AND sku IN (SELECT sku FROM mirror WHERE shop_id IS NULL GROUP BY sku HAVING count(*) = 1))
SELECT coalesce(m.shop_id, link.shop_id) AS shop_id, m.sku, m.qty, m.price FROM mirror m LEFT JOIN link ON m.sku = link.sku AND m.shop_id IS NULL
