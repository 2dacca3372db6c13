SELECT a.article_id, a.sku, min(b.ean) AS ean, count(b.ean) AS n_barcodes
FROM articles a LEFT JOIN barcodes b ON a.article_id = b.article_id
GROUP BY a.article_id, a.sku
