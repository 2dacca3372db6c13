WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1), cnt AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m JOIN causes c ON m.cause = c.cause WHERE (length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' ')), bal AS (SELECT sku, CAST(sum(sq) AS DECIMAL(38,3)) AS qty FROM cnt WHERE year = 2026 AND sku IS NOT NULL GROUP BY sku)
SELECT b.sku, m.shop_id, b.qty AS ledger_qty, m.qty AS published_qty FROM bal b LEFT JOIN mirror m ON b.sku = m.sku
