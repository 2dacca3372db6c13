SELECT sku, warehouse FROM (SELECT DISTINCT sku, warehouse FROM movements WHERE year = 2026)
ORDER BY sku NULLS FIRST, warehouse NULLS FIRST LIMIT 100 OFFSET 0
