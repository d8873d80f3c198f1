-- Each listed SKU with its median price and the part of the data that it falls into.
SELECT sku,
       CASE WHEN count(price) = 0 THEN 'unquoted' WHEN sku[-1] IN ('0', '5') THEN 'test' ELSE 'train' END AS split,
       median(price) AS actual_price
FROM (SELECT DISTINCT sku FROM sku_catalog WHERE sku IS NOT NULL)
LEFT JOIN clean_quotes USING (sku)
GROUP BY sku
