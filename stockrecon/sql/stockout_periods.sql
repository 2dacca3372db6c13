WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1),
cnt AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m JOIN causes c ON m.cause = c.cause
        WHERE length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' ' AND sku IS NOT NULL),
moment AS (SELECT sku, moved_at, sum(coalesce(sq, 0)) AS change FROM cnt WHERE year = 2026 GROUP BY ALL),
level AS (SELECT sku, moved_at, sum(change) OVER (PARTITION BY sku ORDER BY moved_at) AS balance FROM moment),
mark AS (SELECT *, balance <= 0 AND coalesce(lag(balance) OVER w > 0, true) AS begins, lead(moved_at) OVER w AS next_at, lead(balance) OVER w AS next_balance
         FROM level WINDOW w AS (PARTITION BY sku ORDER BY moved_at)),
period AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY sku ORDER BY moved_at) AS n FROM mark)
SELECT sku, min(moved_at) AS from_at, max(CASE WHEN next_balance > 0 THEN next_at END) AS to_at, CAST(min(balance) AS DECIMAL(38,3)) AS lowest
FROM period WHERE balance <= 0 GROUP BY sku, n
