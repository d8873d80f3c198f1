-- All rows of both price tables.
SELECT file_name, quote_id, timestamp, price_usd, venue FROM price_rows
