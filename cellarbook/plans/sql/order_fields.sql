-- What each order spells out.
SELECT * EXCLUDE (received_at) FROM order_wordings
