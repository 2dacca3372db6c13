WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1),
cnt AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m JOIN causes c ON m.cause = c.cause
        WHERE length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' ' AND sku IS NOT NULL),
stock AS (SELECT sku, sum(sq) AS qty FROM cnt WHERE year = 2026 GROUP BY sku),
attribute AS (SELECT shop_id, meta_key, meta_value FROM postmeta QUALIFY row_number() OVER (PARTITION BY shop_id, meta_key ORDER BY meta_id DESC) = 1)
SELECT p.shop_id, s.meta_value AS sku, q.meta_value AS shop_stock, CAST(stock.qty AS DECIMAL(38,3)) AS balance
FROM posts p JOIN attribute s ON s.shop_id = p.shop_id AND s.meta_key = '_sku'
JOIN attribute a ON a.shop_id = p.shop_id AND a.meta_key = '_stock_status' AND a.meta_value = 'instock'
LEFT JOIN attribute q ON q.shop_id = p.shop_id AND q.meta_key = '_stock'
JOIN stock ON stock.sku = s.meta_value
WHERE p.post_type = 'product' AND p.post_status = 'publish' AND stock.qty <= 0
