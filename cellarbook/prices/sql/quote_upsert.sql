-- The latest delivery of each quote id.
SELECT quote_id, sku, timestamp, price_usd, received_at, count(*) OVER same_id AS n_deliveries
FROM price_rows
WHERE NOT is_unreadable AND quote_id IS NOT NULL
WINDOW same_id AS (PARTITION BY quote_id)
QUALIFY row_number() OVER (same_id ORDER BY received_at DESC, is_late DESC, timestamp DESC NULLS LAST,
                           price_usd DESC NULLS LAST) = 1
