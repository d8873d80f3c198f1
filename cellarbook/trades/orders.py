"""Derive trades from log messages.

An ORDER message produces one trade per TRANSACTION message with the same trace ID. Trades are available at
three grains. :func:`trades` returns one row per trade. :func:`counted_trades` returns one row per order with a
``copies`` count, so that pricing and aggregation avoid the join fan-out. :func:`aggregate_trades` returns totals
per SKU and period. :func:`count_trades` and :func:`sum_trades` work at any of these grains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    trunc,
    when,
)

from cellarbook.functions.numbers import is_positive_finite, sum_or_zero
from cellarbook.functions.text import regexp_extract_or_null
from cellarbook.operators.columns import with_column_once
from cellarbook.operators.copies import repeat_rows
from cellarbook.operators.joins import splittable_join, tiled_join
from cellarbook.session import materialize

# Captures an order's action, SKU and bottle count anywhere in the details. Only the first match is used.
ORDER_PATTERN = r"(?U)(buy|sell)\s++(\S++)\s++([0-9]++)"
TRADE_COLUMNS = ("timestamp", "trace_id", "action", "sku", "quantity")
COPIES = "copies"
# Sample one in this many messages to detect skewed traces.
SIZE_SAMPLE_STRIDE = 16

_AGGREGATED_TRADE_COUNT = "summed_trades"


def has_message_type(message_type: str) -> Column:
    """Check whether a message is of exactly this type."""
    return col("message_type") == message_type


def is_trade_candidate() -> Column:
    """Check whether a message is an order or a confirmation, and has a trace ID."""
    return col("trace_id").isNotNull() & col("message_type").isin(
        "ORDER", "TRANSACTION"
    )


def is_parsable_order() -> Column:
    """Check whether ``details`` contains an order whose quantity fits in a 64-bit integer."""
    return (
        regexp_extract_or_null(col("details"), ORDER_PATTERN, 3)
        .try_cast("long")
        .isNotNull()
    )


def order_messages(messages: DataFrame) -> DataFrame:
    """Return the ORDER messages."""
    return messages.where(has_message_type("ORDER"))


def with_order_fields(messages: DataFrame) -> DataFrame:
    """Extract ``action``, ``sku`` and ``bottles`` from ``details`` as strings, or nulls if there is no match."""
    # Split on a single literal character: any other pattern would be recompiled for every row.
    tokens = split(
        regexp_replace(regexp_extract("details", ORDER_PATTERN, 0), r"(?U)\s++", " "),
        " ",
    )
    field_names = ("action", "sku", "bottles")
    fields = {
        name: nullif(get("_wording", index), lit(""))
        for index, name in enumerate(field_names)
    }
    return (
        with_column_once(messages, "_wording", tokens)
        .withColumns(fields)
        .drop("_wording")
    )


def parse_orders(messages: DataFrame) -> DataFrame:
    """Parse all ORDER messages into ``action``, ``sku`` and ``quantity``, which is negative for a buy.

    All three are null if the order cannot be parsed or its quantity overflows a 64-bit integer.
    """
    bottles = col("bottles")
    orders = with_order_fields(order_messages(messages)).withColumn(
        "bottles", bottles.try_cast("long")
    )
    parsed_fields = {
        name: when(bottles.isNotNull(), col(name)) for name in ("action", "sku")
    }
    quantity = when(col("action") == "buy", -bottles).otherwise(bottles)
    return orders.withColumns({**parsed_fields, "quantity": quantity}).drop("bottles")


def readable_orders(messages: DataFrame) -> DataFrame:
    """Return the successfully parsed orders, confirmed or not."""
    return parse_orders(messages).where(col("quantity").isNotNull())


def confirmations(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``trace_id`` and the raw ``transaction_amount`` from TRANSACTION messages that have a trace ID."""
    confirmation_messages = messages.where(
        has_message_type("TRANSACTION") & col("trace_id").isNotNull()
    )
    return confirmation_messages.select(
        "trace_id", col("details").alias("transaction_amount"), *extra_columns
    )


def count_confirmations(messages: DataFrame) -> DataFrame:
    """Count the confirmations per trace, as ``copies``."""
    return confirmations(messages).groupBy("trace_id").agg(count("*").alias(COPIES))


def get_traced_orders(messages: DataFrame) -> DataFrame:
    """Return the parsable orders that have a trace ID and can therefore be confirmed."""
    return readable_orders(messages).where(col("trace_id").isNotNull())


def estimate_trace_sizes(messages: DataFrame, is_order: Column) -> DataFrame:
    """Estimate each trace's number of orders (``n_left``) and other messages (``n_right``) for a tiled join.

    Sampling avoids shuffling all traces. It affects only how rows are distributed across tasks, never the join result.
    A side missed by the sample has at most a few dozen rows, and adaptive query execution splits the other by size.
    """
    predicates = {"n_left": is_order, "n_right": ~is_order}
    estimates = (
        (count_if(predicate) * SIZE_SAMPLE_STRIDE).alias(name)
        for name, predicate in predicates.items()
    )
    return (
        messages.sample(1 / SIZE_SAMPLE_STRIDE, seed=0)
        .groupBy("trace_id")
        .agg(*estimates)
    )


def join_confirmation_amounts(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Join ``orders`` to confirmations on trace ID, returning one row per match with its ``transaction_amount``."""
    trace_sizes = estimate_trace_sizes(
        messages.where(is_trade_candidate()), has_message_type("ORDER")
    )
    return tiled_join(orders, confirmations(messages), "trace_id", trace_sizes)


def executed_trades(messages: DataFrame) -> DataFrame:
    """Return one row per parsable order and matching confirmation, with the raw text of both."""
    orders = get_traced_orders(messages).select(
        "timestamp", "message_type", "trace_id", "details", *TRADE_COLUMNS[2:]
    )
    return join_confirmation_amounts(orders, messages)


def trades(messages: DataFrame) -> DataFrame:
    """Return one row per trade, without the raw message text."""
    return repeat_rows(counted_trades(messages), COPIES)


def counted_trades(messages: DataFrame) -> DataFrame:
    """Return one row per confirmed order, representing ``copies`` identical trades."""
    return join_confirmation_counts(
        get_traced_orders(messages).select(*TRADE_COLUMNS), messages
    )


def join_confirmation_counts(orders: DataFrame, messages: DataFrame) -> DataFrame:
    """Keep the confirmed ``orders`` and add their confirmation count as ``copies``."""
    return splittable_join(orders, count_confirmations(messages), ["trace_id"])


def explode_trades(df: DataFrame) -> DataFrame:
    """Expand counted trades to one row per trade. Call this last, after pricing or enrichment."""
    return repeat_rows(materialize(df), COPIES)


def aggregate_trades(df: DataFrame, period: str) -> DataFrame:
    """Sum trades per SKU, action and ``period`` (e.g. week or quarter), truncating ``timestamp`` to the period start.

    Pre-aggregating reduces the rows that reports join to the catalog. Trades with valid, invalid and null values
    are grouped separately, so reports can still distinguish them.
    """
    period_start = trunc(col("timestamp").cast("date"), period).cast("timestamp_ntz")
    keys = ["sku", "action", period_start.alias("timestamp")]
    measures = ["quantity"]
    if "transaction_value" in df.columns:
        value = col("transaction_value")
        keys.append(
            when(value.isNotNull(), is_positive_finite(value)).alias("_is_usable")
        )
        measures.append("transaction_value")
    totals = [
        F.sum(weight_by_trade_count(df, col(name))).alias(name) for name in measures
    ]
    return (
        df.groupBy(*keys)
        .agg(*totals, count_trades(df).alias(_AGGREGATED_TRADE_COUNT))
        .drop("_is_usable")
    )


def count_trades(df: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts the trades in ``df``, optionally filtered by ``condition``."""
    row_count = (
        col(_AGGREGATED_TRADE_COUNT)
        if _AGGREGATED_TRADE_COUNT in df.columns
        else lit(1)
    )
    return sum_trades(
        df, row_count if condition is None else when(condition, row_count)
    )


def sum_trades(df: DataFrame, value: Column | str) -> Column:
    """Return an aggregate expression that sums ``value`` over the trades in ``df``, treating nulls as zero."""
    return sum_or_zero(
        weight_by_trade_count(df, col(value) if isinstance(value, str) else value)
    )


def weight_by_trade_count(df: DataFrame, value: Column) -> Column:
    """Multiply a per-trade ``value`` by ``copies`` if ``df`` has that column."""
    return value * col(COPIES) if COPIES in df.columns else value


def units_for_action(action: str) -> Column:
    """Return an order's absolute quantity if it matches ``action``, otherwise 0."""
    return when(col("action") == action, F.abs("quantity")).otherwise(0)


def classify_orders(messages: DataFrame) -> DataFrame:
    """Return one row per ORDER message, with a ``status`` of unreadable, unconfirmed or confirmed."""
    status = (
        when(col("quantity").isNull(), "unreadable")
        .when(col(COPIES).isNull(), "unconfirmed")
        .otherwise("confirmed")
    )
    return splittable_join(
        parse_orders(messages), count_confirmations(messages), ["trace_id"], "left"
    ).select(
        "timestamp",
        "trace_id",
        "details",
        "action",
        "sku",
        "quantity",
        status.alias("status"),
    )


def deduplicate_trades_by_trace(messages: DataFrame) -> DataFrame:
    """Return the latest order of each confirmed trace, with the trade count and quantity before deduplication."""
    latest_order = F.max(struct("timestamp", "quantity", "sku", "action"))
    # Sum as decimal: extreme quantities on unconfirmed orders could overflow a 64-bit integer.
    total_quantity = F.sum(col("quantity").cast("decimal(19, 0)"))
    per_trace = (
        readable_orders(messages)
        .groupBy("trace_id")
        .agg(
            latest_order.alias("last"),
            count("*").alias("n_orders"),
            total_quantity.alias("ordered"),
        )
    )
    return per_trace.join(count_confirmations(messages), "trace_id").select(
        "trace_id",
        *(
            col("last")[name].alias(name)
            for name in ("timestamp", "action", "sku", "quantity")
        ),
        (col("n_orders") * col(COPIES)).alias("n_booked"),
        (col("ordered").cast("long") * col(COPIES)).alias("booked_quantity"),
    )
