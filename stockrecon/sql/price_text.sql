SELECT shop_id, sku, price, CASE WHEN CAST(price AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST(price AS VARCHAR), '0'), '.') ELSE CAST(price AS VARCHAR) END AS price_text FROM mirror
