WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1),
n AS (SELECT m.sku, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m LEFT JOIN causes c ON m.cause = c.cause
      WHERE m.year = 2026 AND m.sku IS NOT NULL AND m.sku NOT IN (SELECT sku FROM mirror WHERE sku IS NOT NULL)),
s AS (SELECT sku, CAST(sum(sq) AS DECIMAL(38,3)) AS qty FROM n GROUP BY sku),
a AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY sku ORDER BY article_id) = 1)
SELECT s.sku, a.name, a.description, a.tags_raw, a.net_price, s.qty FROM s LEFT JOIN a ON s.sku = a.sku
