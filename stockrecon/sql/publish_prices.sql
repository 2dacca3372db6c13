WITH pd AS (SELECT mi.shop_id, mi.sku, mi.price AS old_price, CAST(a.net_price * 1.22 AS DECIMAL(38,6)) AS new_price FROM mirror mi JOIN articles a ON mi.sku = a.sku WHERE a.net_price IS NOT NULL),
d AS (SELECT shop_id, max(new_price) AS new_price FROM pd
      WHERE old_price IS NOT NULL AND old_price <> new_price AND shop_id IS NOT NULL GROUP BY shop_id)
SELECT p.meta_id, p.shop_id, p.meta_key,
       CASE WHEN d.new_price IS NOT NULL AND p.meta_key IN ('_regular_price', '_price')
            THEN CASE WHEN CAST(d.new_price AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST(d.new_price AS VARCHAR), '0'), '.') ELSE CAST(d.new_price AS VARCHAR) END ELSE p.meta_value END AS meta_value
FROM postmeta p LEFT JOIN d ON p.shop_id = d.shop_id
