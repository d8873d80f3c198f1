-- Gross and net units per quarter, category and region.
SELECT *, gross_units / nullif(sum(gross_units) OVER rivals, 0)::DOUBLE AS share,
       rank() OVER (rivals ORDER BY gross_units DESC) AS rank
FROM (
    SELECT quarter, product_category_id, region_id, sum(abs(quantity))::BIGINT AS gross_units,
           sum(quantity)::BIGINT AS net_units
    FROM enriched_trades
    WHERE quarter IS NOT NULL AND product_category_id IS NOT NULL AND region_id IS NOT NULL
    GROUP BY ALL
)
WINDOW rivals AS (PARTITION BY quarter, product_category_id)
