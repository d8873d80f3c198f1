"""Failure reasons and market value of unconfirmed orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, regexp_replace, struct

from cellarbook.functions.numbers import sum_or_zero
from cellarbook.functions.times import quarter_label
from cellarbook.gateway.traces import summarize_lifecycles
from cellarbook.operators.joins import splittable_join
from cellarbook.operators.ranking import exact_medians
from cellarbook.session import materialize
from cellarbook.trades.orders import get_traced_orders
from cellarbook.trades.valuation import with_asof_quote


def find_lost_orders(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Return the latest timestamped order of each unconfirmed trace, with its as-of ``value`` and failure ``reason``.

    The reason is the trace's last result with numbers masked as ``#``, so that similar messages group together.
    """
    unconfirmed_traces = summarize_lifecycles(messages).where(
        col("status") == "unconfirmed"
    )
    latest_orders = (
        get_traced_orders(messages)
        .where(col("timestamp").isNotNull())
        .groupBy("trace_id")
        .agg(F.max(struct("timestamp", "quantity", "sku")).alias("last"))
        .join(unconfirmed_traces, "trace_id")
        .select(
            "trace_id",
            "last.*",
            regexp_replace("last_result", "[0-9]++", "#").alias("reason"),
        )
    )
    value = F.abs("quantity") * col("quote.market_price")
    return with_asof_quote(latest_orders, events).select(
        *latest_orders.columns, value.alias("value")
    )


def summarize_losses_by_reason(lost_orders: DataFrame) -> DataFrame:
    """Aggregate :func:`find_lost_orders` by quarter and reason: order counts, total value and median value."""
    keys = ["quarter", "reason"]
    order_values = materialize(
        lost_orders.select(
            quarter_label(col("timestamp")).alias("quarter"), "reason", "value"
        )
    )
    totals = order_values.groupBy(*keys).agg(
        count("*").alias("n_orders"),
        count_if(col("value").isNull()).alias("n_unpriced"),
        sum_or_zero("value").alias("lost_value"),
    )
    medians = exact_medians(order_values, keys, "value").withColumnRenamed(
        "value", "median_value"
    )
    return splittable_join(totals, medians, keys, "left")
