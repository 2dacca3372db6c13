SELECT * FROM movements m
WHERE m.year = 2026 AND m.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM mirror mi WHERE mi.sku = m.sku)
