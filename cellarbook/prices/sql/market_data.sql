-- All quotes whose time is readable or missing.
SELECT quote_id, timestamp, price_usd, venue, sku FROM price_rows WHERE NOT is_unreadable
