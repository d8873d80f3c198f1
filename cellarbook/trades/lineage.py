"""Row-level lineage from each trade to its source log entries, catalog row and price file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cellarbook.operators.joins import splittable_join, tiled_join
from cellarbook.prices.quotes import to_quote_events
from cellarbook.trades import orders
from cellarbook.trades.valuation import with_asof_quote

LINEAGE = "trade_lineage"


def build_trade_lineage(
    records: DataFrame, catalog: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Build one lineage row per trade and catalog row, from log records with ``line_no`` and ``file_name``.

    ``quotes`` must have ``file_name`` and ``received_at``. A redelivered quote is attributed to the earliest
    file received, with ties broken by the lowest file name.
    """

    def select_with_source(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
        return df.select(
            *columns,
            col("line_no").alias(f"{prefix}_line"),
            col("file_name").alias(f"{prefix}_file"),
        )

    first_file = F.min(struct("received_at", "file_name"))["file_name"]
    events = (
        to_quote_events(quotes, "received_at", "file_name")
        .groupBy("sku", "timestamp", "quote")
        .agg(first_file.alias("price_file"))
        .select("sku", "timestamp", struct("quote.*", "price_file").alias("quote"))
    )
    order_records = select_with_source(
        orders.get_traced_orders(records),
        "order",
        "timestamp",
        "trace_id",
        "sku",
        "quantity",
    )
    products = catalog.select("sku", col("id").alias("product_id"))
    enriched_orders = splittable_join(
        with_asof_quote(order_records, events), products, ["sku"], "left"
    )

    confirmation_records = select_with_source(
        orders.confirmations(records, "line_no", "file_name"),
        "confirmation",
        "trace_id",
    )
    trace_sizes = orders.estimate_trace_sizes(
        records.where(orders.is_trade_candidate()), orders.has_message_type("ORDER")
    )
    return tiled_join(
        enriched_orders, confirmation_records, "trace_id", trace_sizes
    ).select(
        "order_line",
        "confirmation_line",
        "product_id",
        "timestamp",
        "trace_id",
        "sku",
        "quantity",
        "quote.market_price",
        "order_file",
        "confirmation_file",
        "quote.quote_id",
        "quote.price_file",
    )
