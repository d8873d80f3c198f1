-- The whole ranking as read back from CSV, which cannot tell empty text from null.
SELECT brand_id, nullif(brand_name, '') AS brand_name, sku, transaction_value FROM most_profitable_brands
