WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1),
cnt AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m JOIN causes c ON m.cause = c.cause
        WHERE length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' ' AND sku IS NOT NULL),
own AS (SELECT * FROM cnt WHERE year = 2026),
hand AS (SELECT sku, sum(coalesce(sq, 0)) AS qty FROM own GROUP BY sku),
r AS (SELECT movement_id, sku, moved_at, sq, coalesce(sum(sq) OVER (PARTITION BY sku ORDER BY moved_at DESC, movement_id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
      FROM own WHERE sq > 0)
SELECT movement_id, sku, moved_at, CAST(sq AS DECIMAL(29,3)) AS received, CAST(least(sq, qty - newer) AS DECIMAL(38,3)) AS remaining
FROM r JOIN hand USING (sku) WHERE qty - newer > 0
