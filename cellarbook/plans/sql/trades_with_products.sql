-- Each trade with every catalog row of its SKU.
SELECT t.*, c.* EXCLUDE (id, sku, year) FROM bare_trades t LEFT JOIN sku_catalog c ON c.sku = t.sku
