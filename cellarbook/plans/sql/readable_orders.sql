-- The orders that have a quantity.
SELECT * FROM signed_orders WHERE quantity IS NOT NULL
