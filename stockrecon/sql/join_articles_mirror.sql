SELECT m.shop_id, m.sku, m.qty, m.price, a.article_id, a.net_price FROM mirror m LEFT JOIN articles a ON m.sku = a.sku
