SELECT sku, count(*) AS n_rows, count(DISTINCT shop_id) AS n_ids, min(shop_id) AS min_shop_id, max(shop_id) AS max_shop_id
FROM mirror GROUP BY sku HAVING count(*) >= 2
