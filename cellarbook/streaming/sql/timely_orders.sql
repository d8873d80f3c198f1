-- The readable orders that arrived within 24 hours of their time.
SELECT * FROM decoded_orders WHERE quantity IS NOT NULL AND received_at <= timestamp + INTERVAL 24 HOUR
