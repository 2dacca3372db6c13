WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1),
cnt AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m JOIN causes c ON m.cause = c.cause
        WHERE length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' ' AND sku IS NOT NULL),
stock AS (SELECT sku, warehouse, sum(sq) AS qty FROM cnt WHERE year = 2026 AND warehouse IS NOT NULL GROUP BY ALL HAVING sum(sq) <> 0),
laid AS (SELECT sku, warehouse, qty > 0 AS gives, sum(abs(qty)) OVER (PARTITION BY sku, qty > 0 ORDER BY warehouse) AS high, abs(qty) AS size FROM stock)
SELECT g.sku, g.warehouse AS from_warehouse, r.warehouse AS to_warehouse,
       CAST(least(g.high, r.high) - greatest(g.high - g.size, r.high - r.size) AS DECIMAL(38,3)) AS qty
FROM laid g JOIN laid r ON g.sku = r.sku AND g.gives AND NOT r.gives
WHERE least(g.high, r.high) > greatest(g.high - g.size, r.high - r.size)
