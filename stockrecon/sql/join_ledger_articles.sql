WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1)
SELECT m.*, a.article_id, a.name, a.unit, a.net_price FROM um m LEFT JOIN articles a ON m.sku = a.sku WHERE m.year = 2026
