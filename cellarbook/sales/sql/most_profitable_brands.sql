-- All brand and SKU pairs by revenue.
SELECT row_number() OVER (ORDER BY transaction_value DESC, brand_id, sku, brand_name) AS rank, * FROM window_revenues
