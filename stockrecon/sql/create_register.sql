WITH um AS (SELECT * FROM movements WHERE year = 2026 AND sku IS NOT NULL AND sku NOT IN (SELECT sku FROM mirror WHERE sku IS NOT NULL)
            QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1),
signed AS (SELECT m.*, m.qty * (CASE WHEN c.flags IS NULL THEN NULL WHEN length(c.flags) < 4 THEN 1 WHEN substr(c.flags, 4, 1) = '-' THEN -1 WHEN substr(c.flags, 4, 1) IN ('+', ' ') THEN 1 WHEN substr(c.flags, 4, 1) BETWEEN '0' AND '9' THEN CAST(substr(c.flags, 4, 1) AS INTEGER) * 10 + 1 ELSE 0 END) AS sq FROM um m LEFT JOIN causes c ON m.cause = c.cause),
run AS (SELECT unnest(generate_series(TIMESTAMP '2026-02-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH)) AS run_at),
item AS (SELECT unnest(from_json(body, '{"create": [{"id": "BIGINT", "sku": "VARCHAR", "error": "JSON"}]}').create) AS i, received_at, reply_id
         FROM create_replies WHERE http_status IN (200, 201) AND json_valid(body)),
created AS (SELECT sku, min(id) AS shop_id FROM (SELECT i.id AS id, i.sku AS sku FROM item WHERE i.id > 0 AND i.error IS NULL AND i.sku <> ''
                                               QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY received_at DESC, reply_id DESC) = 1) GROUP BY sku),
request AS (SELECT s.sku, r.run_at, sum(s.sq) AS qty, row_number() OVER (PARTITION BY s.sku ORDER BY r.run_at) AS n
            FROM run r JOIN signed s ON s.loaded_at < (r.run_at AT TIME ZONE 'UTC') GROUP BY s.sku, r.run_at)
SELECT sku, CAST(min(run_at) AS DATE) AS first_run, CAST(max(run_at) AS DATE) AS last_run, CAST(count(*) AS INTEGER) AS n_requests,
       CAST(arg_max(struct_pack(q := qty), run_at).q AS DECIMAL(38,3)) AS qty, any_value(shop_id) AS shop_id
FROM request LEFT JOIN created USING (sku) WHERE shop_id IS NULL OR n = 1 GROUP BY sku
