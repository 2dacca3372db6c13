WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1), cnt AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m JOIN causes c ON m.cause = c.cause WHERE (length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' '))
SELECT sku, CAST(date_trunc('month', moved_at) AS DATE) AS month,
       CAST(coalesce(sum(CASE WHEN sq > 0 THEN sq END), 0) AS DECIMAL(38,3)) AS inbound,
       CAST(coalesce(sum(CASE WHEN sq < 0 THEN -sq END), 0) AS DECIMAL(38,3)) AS outbound,
       CAST(coalesce(sum(CASE WHEN sq > 0 THEN sq END), 0) - coalesce(sum(CASE WHEN sq < 0 THEN -sq END), 0) AS DECIMAL(38,3)) AS net,
       count(*) AS n
FROM cnt WHERE sku IS NOT NULL GROUP BY sku, CAST(date_trunc('month', moved_at) AS DATE)
