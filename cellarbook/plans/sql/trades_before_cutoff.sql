-- The trades before February 2025.
SELECT * FROM bare_trades WHERE timestamp < TIMESTAMP '2025-02-01'
