WITH um AS (SELECT * FROM movements QUALIFY row_number() OVER (PARTITION BY movement_id ORDER BY loaded_at) = 1)
SELECT year, cause, count(*) AS n, CAST(sum(qty) AS DECIMAL(38,3)) AS qty FROM um
WHERE cause IS NULL OR cause NOT IN (SELECT cause FROM causes) GROUP BY year, cause
