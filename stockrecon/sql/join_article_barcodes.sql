SELECT a.article_id, a.sku, b.ean FROM articles a LEFT JOIN barcodes b ON a.article_id = b.article_id
