SELECT article_id, sku, net_price, CAST(net_price + net_price / 100 * 22 AS DECIMAL(38,6)) AS gross_price FROM articles
