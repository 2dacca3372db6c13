WITH r AS (SELECT * FROM create_replies WHERE http_status IN (200, 201) AND json_valid(body)
           AND json_type(CAST(body AS JSON)) = 'OBJECT' AND json_type(CAST(body AS JSON), '$.create') = 'ARRAY'),
items AS (SELECT reply_id, received_at, unnest(json_extract(body, '$.create[*]')) AS it FROM r),
ok AS (SELECT reply_id, received_at,
         TRY_CAST(json_extract_string(it, '$.id') AS BIGINT) AS shop_id,
         json_extract_string(it, '$.sku') AS sku,
         TRY_CAST(trim(json_extract_string(it, '$.stock_quantity')) AS DECIMAL(18,3)) AS qty,
         TRY_CAST(trim(json_extract_string(it, '$.regular_price')) AS DECIMAL(22,6)) AS price,
         json_extract(it, '$.error') AS err
       FROM items)
SELECT shop_id, sku, qty, price FROM ok
WHERE shop_id > 0 AND sku IS NOT NULL AND sku <> '' AND (err IS NULL OR json_type(err) = 'NULL')
QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY received_at DESC, reply_id DESC) = 1
