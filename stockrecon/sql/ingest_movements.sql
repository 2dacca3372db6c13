WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1)
SELECT * FROM um WHERE sku IS NOT NULL AND cause IS NOT NULL AND qty IS NOT NULL AND moved_at IS NOT NULL
  AND year = year(moved_at)
