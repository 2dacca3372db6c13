SELECT movement_id, count(*) AS copies,
       count(DISTINCT (year, sku, warehouse, cause, qty, moved_at, loaded_at)) = 1 AS identical,
       arg_max(year, loaded_at) AS year
FROM movements GROUP BY movement_id HAVING count(*) >= 2
