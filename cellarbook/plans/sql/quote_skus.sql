-- The id and SKU of every price row.
SELECT quote_id, sku FROM price_rows
