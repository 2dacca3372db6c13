WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1),
o AS (SELECT sku, count(*) AS n, CAST(sum(qty) AS DECIMAL(38,3)) AS qty, min(moved_at) AS first_at, max(moved_at) AS last_at
      FROM um WHERE year = 2026 AND sku IS NOT NULL AND sku NOT IN (SELECT sku FROM articles) GROUP BY sku)
SELECT o.*, (SELECT min(a.sku) FROM articles a WHERE upper(trim(a.sku)) = upper(trim(o.sku))) AS near_sku FROM o
