WITH d AS (SELECT shop_id, max(price) AS price FROM mirror WHERE shop_id IS NOT NULL AND price IS NOT NULL GROUP BY shop_id)
SELECT p.meta_id, p.shop_id, p.meta_key,
       CASE WHEN d.price IS NOT NULL AND p.meta_key IN ('_regular_price', '_price')
            THEN CASE WHEN CAST(d.price AS VARCHAR) LIKE '%.%' THEN rtrim(rtrim(CAST(d.price AS VARCHAR), '0'), '.') ELSE CAST(d.price AS VARCHAR) END ELSE p.meta_value END AS meta_value
FROM postmeta p LEFT JOIN d ON p.shop_id = d.shop_id
