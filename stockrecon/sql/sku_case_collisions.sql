WITH s AS (SELECT DISTINCT sku AS spelling, 'movements' AS source FROM movements WHERE sku IS NOT NULL
  UNION SELECT DISTINCT sku, 'articles' FROM articles WHERE sku IS NOT NULL
  UNION SELECT DISTINCT sku, 'mirror' FROM mirror WHERE sku IS NOT NULL
  UNION SELECT DISTINCT meta_value, 'shop' FROM postmeta WHERE meta_key = '_sku' AND meta_value IS NOT NULL)
SELECT upper(trim(spelling)) AS norm, list_sort(list(DISTINCT spelling)) AS spellings, list_sort(list(DISTINCT source)) AS sources
FROM s WHERE upper(trim(spelling)) <> '' GROUP BY upper(trim(spelling)) HAVING count(DISTINCT spelling) >= 2
