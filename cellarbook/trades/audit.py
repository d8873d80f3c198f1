"""Data quality checks on the trade table: orders dropped during ingestion and valuation quality."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from cellarbook.functions.numbers import is_positive_finite, parse_amount
from cellarbook.functions.times import to_day, quarter_label, seconds_between
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.joins import splittable_join
from cellarbook.operators.ranking import top_per_group
from cellarbook.session import materialize
from cellarbook.trades import orders
from cellarbook.trades.valuation import with_market_price, with_asof_quote

# Absolute tolerance in dollars, to absorb floating-point error.
_EPSILON = 1e-6


def compute_order_funnel(
    messages: DataFrame, catalog: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Count the orders per day that pass each successive stage: parsing, confirmation, catalog lookup and pricing."""
    classified_orders = orders.classify_orders(messages).where(
        col("timestamp").isNotNull()
    )
    priced_orders = with_market_price(
        classified_orders.select("timestamp", "sku", "quantity", "status"), quotes
    )
    catalog_skus = catalog.select("sku", lit(True).alias("in_catalog")).distinct()
    is_confirmed = col("status") == "confirmed"
    is_listed = is_confirmed & col("in_catalog")
    return (
        splittable_join(priced_orders, catalog_skus, ["sku"], "left")
        .groupBy(to_day(col("timestamp")).alias("day"))
        .agg(
            count("*").alias("n_orders"),
            count_if(col("status") != "unreadable").alias("n_readable"),
            count_if(is_confirmed).alias("n_confirmed"),
            count_if(is_listed).alias("n_listed"),
            count_if(is_listed & col("market_price").isNotNull()).alias("n_priced"),
        )
    )


def reconcile_amounts(
    messages: DataFrame, quotes: DataFrame, tolerance: float = 0.05
) -> DataFrame:
    """Compare each confirmation's logged amount with the trade's market value, using a relative ``tolerance``."""
    traced_orders = orders.get_traced_orders(messages).select(
        "timestamp", "trace_id", "sku", "quantity"
    )
    trades = orders.join_confirmation_amounts(
        with_market_price(traced_orders, quotes), messages
    )
    logged_amount = col("logged_amount")
    market_value = col("market_price") * F.abs("quantity")
    status = (
        when(logged_amount.isNull(), "no_amount")
        .when(~is_positive_finite(market_value), "no_value")
        .when(
            F.abs(logged_amount - market_value) > tolerance * market_value + _EPSILON,
            "mismatch",
        )
        .otherwise("match")
    )
    return trades.withColumn(
        "logged_amount", parse_amount(col("transaction_amount"))
    ).select(
        *traced_orders.columns,
        logged_amount,
        market_value.alias("market_value"),
        status.alias("status"),
    )


def compute_price_coverage(
    priced_trades: DataFrame, stale_after: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Summarize trades by quarter and quote status: missing, invalid price, stale or fresh."""
    trade_time = col("timestamp")
    quote_age = seconds_between(col("price_time"), trade_time)
    status = (
        when(col("price_time").isNull(), "no_quote")
        .when(~is_positive_finite(col("market_price")), "bad_price")
        .when(quote_age > stale_after.total_seconds(), "stale")
        .otherwise("fresh")
    )
    return (
        priced_trades.where(trade_time.isNotNull())
        .groupBy(quarter_label(trade_time).alias("quarter"), status.alias("status"))
        .agg(
            orders.count_trades(priced_trades).alias("n_trades"),
            count_distinct("sku").alias("n_skus"),
            orders.sum_trades(priced_trades, F.abs("quantity")).alias("units"),
            F.max(quote_age).alias("max_age_seconds"),
        )
    )


def compute_markouts(
    trades: DataFrame, events: DataFrame, horizon: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute markouts per SKU and quarter: the gain relative to executing the same trades ``horizon`` later.

    A sell gains if the price subsequently falls, and a buy if it rises. Excludes unpriced trades and
    trades whose horizon extends past the latest timestamp across all quote ``events``.
    """
    timestamp = col("timestamp")
    price = col("quote.market_price")
    # Shift the quotes back by the horizon so that a single as-of join returns both the current and the future price.
    shifted_events = events.select(
        "sku",
        (timestamp - lit(horizon)).alias("timestamp"),
        col("quote").alias("later"),
    )
    eligible_trades = trades.where(
        timestamp <= shifted_events.agg(F.max(timestamp)).scalar()
    )
    return (
        with_asof_quote(eligible_trades, union_by_name(events, shifted_events))
        .where(price.isNotNull())
        .groupBy("sku", quarter_label(timestamp).alias("quarter"))
        .agg(
            orders.count_trades(trades).alias("n_trades"),
            orders.sum_trades(trades, F.abs("quantity") * price).alias("traded_value"),
            orders.sum_trades(
                trades, col("quantity") * (price - col("later.market_price"))
            ).alias("markout"),
        )
    )


def estimate_value_quantiles(
    priced_trades: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of absolute trade value per quarter and action.

    ``priced_trades`` must have one row per trade. The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        F.abs("transaction_value"), list(probabilities.values()), accuracy
    )
    return (
        priced_trades.where(is_positive_finite(col("market_price")))
        .groupBy(quarter_label(col("timestamp")).alias("quarter"), "action")
        .agg(
            count("*").alias("n_trades"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def draw_audit_sample(trades: DataFrame, size: int = 25, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of up to ``size`` trades per quarter and action. Expects one trade per trace.

    Selects the traces with the lowest hashes, so the sample is uniform and does not depend on row
    order. ``weight`` is the number of trades that each sampled trade represents.
    """
    stratum_keys = ["quarter", "action"]
    population = trades.where(col("timestamp").isNotNull()).select(
        *orders.TRADE_COLUMNS
    )
    population = materialize(
        population.withColumn("quarter", quarter_label(col("timestamp")))
    )
    sample = top_per_group(
        population,
        stratum_keys,
        [xxhash64(lit(seed), "trace_id"), "trace_id"],
        size,
        rank="draw_no",
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return sample.join(stratum_sizes, stratum_keys).select(
        *stratum_keys,
        "draw_no",
        "trace_id",
        "timestamp",
        "sku",
        "quantity",
        "stratum_size",
        weight.alias("weight"),
    )
