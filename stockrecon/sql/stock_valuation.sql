WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1),
cnt AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m JOIN causes c ON m.cause = c.cause
        WHERE length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' ' AND sku IS NOT NULL),
stock AS (SELECT sku, warehouse, sum(sq) AS qty FROM cnt WHERE year = 2026 GROUP BY ALL HAVING sum(sq) <> 0),
price AS (SELECT sku, arg_min(net_price, article_id) AS price FROM articles WHERE net_price IS NOT NULL GROUP BY sku)
SELECT warehouse, count(*) AS n_skus, count(*) FILTER (WHERE price IS NULL) AS n_unpriced,
       CAST(coalesce(sum(CAST(qty AS DECIMAL(24,3)) * CAST(price AS DECIMAL(14,4))) FILTER (WHERE qty > 0), 0) AS DOUBLE) AS on_hand_value,
       CAST(coalesce(sum(CAST(qty AS DECIMAL(24,3)) * CAST(price AS DECIMAL(14,4))) FILTER (WHERE qty < 0), 0) AS DOUBLE) AS short_value
FROM stock LEFT JOIN price USING (sku) GROUP BY warehouse
