WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1)
SELECT m.*, c.flags FROM um m LEFT JOIN causes c ON m.cause = c.cause WHERE m.year = 2026
