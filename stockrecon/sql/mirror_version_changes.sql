WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1), cnt AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m JOIN causes c ON m.cause = c.cause WHERE (length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' ')), bal AS (SELECT sku, CAST(sum(sq) AS DECIMAL(38,3)) AS qty FROM cnt WHERE year = 2026 AND sku IS NOT NULL GROUP BY sku), abal AS (SELECT * FROM bal WHERE sku IN (SELECT sku FROM articles)), sp AS (SELECT p.shop_id, m.meta_value AS sku, m.meta_id FROM posts p JOIN postmeta m ON p.shop_id = m.shop_id WHERE p.post_type = 'product' AND m.meta_key = '_sku'), ids AS (SELECT DISTINCT shop_id FROM sp),
cur AS (SELECT shop_id, arg_max(sku, meta_id) AS sku FROM sp GROUP BY shop_id),
removed AS (SELECT * FROM mirror WHERE shop_id IS NOT NULL AND shop_id NOT IN (SELECT shop_id FROM ids)),
registered AS (SELECT shop_id, sku, CAST(NULL AS DECIMAL(18,3)) AS qty, CAST(NULL AS DECIMAL(22,6)) AS price FROM cur
               WHERE shop_id NOT IN (SELECT shop_id FROM mirror WHERE shop_id IS NOT NULL)),
aligned AS (SELECT shop_id, sku, qty, price FROM mirror WHERE shop_id IS NULL OR shop_id IN (SELECT shop_id FROM ids)
            UNION ALL SELECT * FROM registered),
st AS (SELECT al.shop_id, al.sku, b.qty AS new_qty FROM aligned al JOIN abal b ON al.sku = b.sku
       WHERE b.qty IS NOT NULL AND (al.qty IS NULL OR al.qty <> b.qty)),
pr AS (SELECT al.shop_id, al.sku, CAST(a.net_price * 1.22 AS DECIMAL(38,6)) AS new_price
       FROM aligned al JOIN articles a ON al.sku = a.sku
       WHERE a.net_price IS NOT NULL AND (al.price IS NULL OR al.price <> a.net_price * 1.22)),
np AS (SELECT m.sku, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m LEFT JOIN causes c ON m.cause = c.cause
       WHERE m.year = 2026 AND m.sku IS NOT NULL AND m.sku NOT IN (SELECT sku FROM aligned WHERE sku IS NOT NULL)),
npq AS (SELECT sku, CAST(sum(sq) AS DECIMAL(38,3)) AS qty FROM np GROUP BY sku),
art AS (SELECT * FROM articles QUALIFY row_number() OVER (PARTITION BY sku ORDER BY article_id) = 1),
log AS (
  SELECT 'remove' AS action, shop_id, sku, CAST(qty AS DECIMAL(38,3)) AS qty, CAST(price AS DECIMAL(38,6)) AS price FROM removed
  UNION ALL SELECT 'register', shop_id, sku, NULL, NULL FROM registered
  UNION ALL SELECT 'stock', shop_id, sku, new_qty, NULL FROM st
  UNION ALL SELECT 'price', shop_id, sku, NULL, new_price FROM pr
  UNION ALL SELECT 'create', NULL, npq.sku, npq.qty, art.net_price FROM npq LEFT JOIN art ON npq.sku = art.sku),
sq AS (SELECT shop_id, max(new_qty) AS v FROM st WHERE shop_id IS NOT NULL GROUP BY shop_id),
spp AS (SELECT shop_id, max(new_price) AS v FROM pr WHERE shop_id IS NOT NULL GROUP BY shop_id),
after AS (SELECT al.shop_id, al.sku, CAST(coalesce(sq.v, al.qty) AS DECIMAL(38,3)) AS qty,
                 CAST(coalesce(spp.v, al.price) AS DECIMAL(38,6)) AS price
          FROM aligned al LEFT JOIN sq ON al.shop_id = sq.shop_id LEFT JOIN spp ON al.shop_id = spp.shop_id),
before AS (SELECT shop_id, sku, CAST(qty AS DECIMAL(38,3)) AS qty, CAST(price AS DECIMAL(38,6)) AS price FROM mirror)
SELECT 'old' AS change, * FROM (SELECT * FROM before EXCEPT ALL SELECT * FROM after)
UNION ALL
SELECT 'new', * FROM (SELECT * FROM after EXCEPT ALL SELECT * FROM before)
