WITH p AS (SELECT * FROM shop_pages WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'ARRAY'),
items AS (SELECT fetch_id, crawl_id, page_no, fetched_at, unnest(json_extract(body, '$[*]')) AS it FROM p),
prod AS (SELECT fetch_id, crawl_id, page_no, fetched_at,
           TRY_CAST(json_extract_string(it, '$.id') AS BIGINT) AS shop_id,
           json_extract_string(it, '$.sku') AS sku,
           coalesce(TRY_CAST(trim(json_extract_string(it, '$.price')) AS DECIMAL(22,6)), 0) AS price,
           coalesce(TRY_CAST(trim(json_extract_string(it, '$.stock_quantity')) AS DECIMAL(18,3)), 0) AS qty
         FROM items),
pc AS (SELECT * FROM prod WHERE shop_id IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY crawl_id, shop_id ORDER BY fetched_at DESC, fetch_id DESC) = 1),
l AS (SELECT * FROM pc QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY crawl_id DESC) = 1)
SELECT m.shop_id, m.sku, l.qty AS listed_qty, m.qty AS mirror_qty, l.price AS listed_price, m.price AS mirror_price
FROM mirror m JOIN l ON m.shop_id = l.shop_id
WHERE m.qty IS NULL OR m.qty <> l.qty OR m.price IS NULL OR m.price <> l.price
