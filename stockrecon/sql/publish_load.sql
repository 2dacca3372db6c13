WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1),
cnt AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m JOIN causes c ON m.cause = c.cause
        WHERE length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' ' AND sku IS NOT NULL),
step AS (SELECT sku, to_timestamp((epoch_us(loaded_at) // 120000000 + 1) * 120) AS run_at, sum(sq) AS change FROM cnt WHERE year = 2026 AND sq IS NOT NULL GROUP BY ALL),
sent AS (SELECT sku, run_at FROM step QUALIFY change <> 0 OR row_number() OVER (PARTITION BY sku ORDER BY run_at) = 1)
SELECT run_at, count(*) AS n_requests FROM sent JOIN mirror USING (sku)
WHERE shop_id IS NOT NULL AND sku IN (SELECT sku FROM articles) GROUP BY run_at
