-- All quotes as read back from CSV, which cannot tell empty text from null.
SELECT nullif(quote_id, '') AS quote_id, timestamp, price_usd, nullif(venue, '') AS venue, nullif(sku, '') AS sku
FROM market_data
