SELECT DISTINCT sku, warehouse FROM movements WHERE year = 2026
