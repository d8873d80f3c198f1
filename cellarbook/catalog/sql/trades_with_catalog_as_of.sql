-- Each trade with the catalog version whose period holds it.
SELECT t.timestamp, t.trace_id, t.action, t.sku, t.quantity, h.version, h.brand_id, h.brand_name, h.region_id,
       h.region_name
FROM executed_trades t
LEFT JOIN catalog_history h
       ON h.sku = t.sku AND t.timestamp >= coalesce(h.valid_from, '-infinity')
           AND t.timestamp < coalesce(h.valid_to, 'infinity')
