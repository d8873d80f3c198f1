-- The trades of the watched SKUs.
SELECT t.*, w.list_position FROM bare_trades t JOIN watch_list w ON w.sku = t.sku
