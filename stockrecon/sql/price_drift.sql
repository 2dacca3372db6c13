WITH pd AS (SELECT mi.shop_id, mi.sku, mi.price AS old_price, CAST(a.net_price * 1.22 AS DECIMAL(38,6)) AS new_price FROM mirror mi JOIN articles a ON mi.sku = a.sku WHERE a.net_price IS NOT NULL)
SELECT shop_id, sku, old_price, new_price FROM pd WHERE old_price IS NOT NULL AND old_price <> new_price
