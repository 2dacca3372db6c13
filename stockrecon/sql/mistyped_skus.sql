WITH known AS (SELECT DISTINCT sku FROM articles WHERE sku IS NOT NULL),
orphan AS (SELECT sku, count(DISTINCT movement_id) AS n_moves FROM movements WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM known) GROUP BY sku)
SELECT o.sku, k.sku AS article_sku, count(*) OVER (PARTITION BY o.sku) AS n_candidates, n_moves
FROM orphan o JOIN known k ON levenshtein(o.sku, k.sku) = 1
