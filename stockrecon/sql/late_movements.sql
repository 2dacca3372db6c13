WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1)
SELECT movement_id, sku, year, moved_at, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(moved_at)) / 1000000) AS BIGINT) AS lag_seconds,
       year(loaded_at) > year AS crosses_year
FROM um WHERE epoch_us(loaded_at) - epoch_us(moved_at) > CAST(86400 AS BIGINT) * 1000000
