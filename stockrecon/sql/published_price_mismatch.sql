WITH pm AS (SELECT shop_id, meta_key, arg_max(meta_value, meta_id) AS v FROM postmeta
            WHERE meta_key IN ('_regular_price', '_price') GROUP BY shop_id, meta_key),
x AS (SELECT m.shop_id, m.sku, m.price AS mirror_price,
        (SELECT v FROM pm WHERE pm.shop_id = m.shop_id AND meta_key = '_regular_price') AS regular_price,
        (SELECT v FROM pm WHERE pm.shop_id = m.shop_id AND meta_key = '_price') AS price
      FROM mirror m WHERE m.shop_id IS NOT NULL AND m.price IS NOT NULL
        AND m.shop_id IN (SELECT shop_id FROM posts WHERE post_type = 'product'))
SELECT * FROM x
WHERE regular_price IS NULL OR TRY_CAST(trim(regular_price) AS DECIMAL(38,18)) IS NULL
   OR TRY_CAST(trim(regular_price) AS DECIMAL(38,18)) <> mirror_price
   OR price IS NULL OR TRY_CAST(trim(price) AS DECIMAL(38,18)) IS NULL
   OR TRY_CAST(trim(price) AS DECIMAL(38,18)) <> mirror_price
