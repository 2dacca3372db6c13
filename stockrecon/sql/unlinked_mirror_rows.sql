SELECT sku, qty, price, sku IN (SELECT sku FROM articles WHERE sku IS NOT NULL) AS has_article
FROM mirror WHERE shop_id IS NULL
