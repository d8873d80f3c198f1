-- Each unlisted SKU compared with every code. Two texts are one edit apart if they agree after the first difference.
WITH codes AS (
    SELECT DISTINCT code, translate(code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS b
    FROM products WHERE code IS NOT NULL
), unlisted AS (
    SELECT sku, count(*) AS n_trades, sum(quantity)::BIGINT AS net_quantity,
           translate(sku, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS a
    FROM executed_trades WHERE sku NOT IN (SELECT code FROM codes) GROUP BY sku
), candidates AS (
    SELECT sku, code, (a <> b)::INT AS edits
    FROM (SELECT *, [k FOR k IN range(1, length(a) + 2) IF a[k] <> b[k]][1] AS i FROM unlisted
          JOIN codes ON abs(length(a) - length(b)) <= 1)
    WHERE a = b OR a[i + 1:] = b[i + 1:] OR a[i:] = b[i + 1:] OR a[i + 1:] = b[i:]
)
SELECT sku, n_trades, net_quantity, count(code) AS n_candidates, first(code ORDER BY edits, code) AS suggested_code,
       min(edits) AS edits
FROM unlisted LEFT JOIN candidates USING (sku)
GROUP BY ALL
