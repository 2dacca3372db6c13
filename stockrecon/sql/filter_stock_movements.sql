WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1)
SELECT m.* FROM um m JOIN causes c ON m.cause = c.cause WHERE (length(c.flags) >= 4 AND substr(c.flags, 4, 1) <> ' ')
