-- Each trade's logged amount against its market value.
SELECT timestamp, trace_id, sku, quantity,
       CASE WHEN regexp_full_match(transaction_amount, '(\$|USD )?[0-9][0-9,]*(\.[0-9]+)?')
            THEN regexp_replace(transaction_amount, '[^0-9.]', '', 'g')::DOUBLE
       END AS logged_amount,
       market_price * abs(quantity) AS market_value,
       CASE WHEN logged_amount IS NULL THEN 'no_amount'
            WHEN NOT coalesce(isfinite(market_value) AND market_value > 0, false) THEN 'no_value'
            WHEN abs(logged_amount - market_value) > 0.05 * market_value + 1e-6 THEN 'mismatch'
            ELSE 'match'
       END AS status
FROM quoted_trades
