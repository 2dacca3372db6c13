WITH pd AS (SELECT mi.shop_id, mi.sku, mi.price AS old_price, CAST(a.net_price * 1.22 AS DECIMAL(38,6)) AS new_price FROM mirror mi JOIN articles a ON mi.sku = a.sku WHERE a.net_price IS NOT NULL)
SELECT 'PUT' AS method, '/v3/products/' || CAST(shop_id AS VARCHAR) AS path,
       '{"regular_price":"' || CASE WHEN CAST(new_price AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST(new_price AS VARCHAR), '0'), '.') ELSE CAST(new_price AS VARCHAR) END || '"}' AS body
FROM pd WHERE old_price IS NOT NULL AND old_price <> new_price AND shop_id IS NOT NULL
