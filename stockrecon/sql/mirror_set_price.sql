WITH pd AS (SELECT mi.shop_id, mi.sku, mi.price AS old_price, CAST(a.net_price * 1.22 AS DECIMAL(38,6)) AS new_price FROM mirror mi JOIN articles a ON mi.sku = a.sku WHERE a.net_price IS NOT NULL),
d AS (SELECT shop_id, max(new_price) AS new_price FROM pd
      WHERE old_price IS NOT NULL AND old_price <> new_price AND shop_id IS NOT NULL GROUP BY shop_id)
SELECT m.shop_id, m.sku, m.qty, CAST(coalesce(d.new_price, m.price) AS DECIMAL(38,6)) AS price
FROM mirror m LEFT JOIN d ON m.shop_id = d.shop_id
