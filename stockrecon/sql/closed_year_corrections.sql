WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1),
cnt AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m JOIN causes c ON m.cause = c.cause
        WHERE length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' ' AND sku IS NOT NULL),
known AS (SELECT *, loaded_at >= make_timestamptz(year + 1, 1, 1, 0, 0, 0, 'UTC') AS late FROM cnt)
SELECT year, sku, count(*) FILTER (WHERE late) AS n_late,
       CAST(coalesce(sum(sq) FILTER (WHERE NOT late), 0) AS DECIMAL(38,3)) AS closing_then,
       CAST(coalesce(sum(sq), 0) AS DECIMAL(38,3)) AS closing_now,
       CAST(coalesce(sum(sq) FILTER (WHERE late), 0) AS DECIMAL(38,3)) AS correction
FROM known GROUP BY year, sku HAVING count(*) FILTER (WHERE late) > 0
