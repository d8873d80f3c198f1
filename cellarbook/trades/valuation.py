"""Market valuation of trades. Each pricing method returns exactly one row per input trade."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cellarbook.functions.times import to_day
from cellarbook.operators.asof import asof_join, accumulate_events
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.joins import MAX_BROADCAST_KEYS
from cellarbook.operators.series import running_max, running_min, running_sum
from cellarbook.prices.quotes import to_quote_events
from cellarbook.session import materialize_with_metrics

PRICE_COLUMNS = ("price_time", "market_price", "transaction_value")


def with_asof_quote(trades: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``quote`` with an as-of join to the output of :func:`to_quote_events`. Unmatched trades get null."""
    return asof_join(trades, events, ["sku"], "timestamp")


def value_trades(quoted_trades: DataFrame) -> DataFrame:
    """Replace the ``quote`` struct with the quote time, market price and signed transaction value."""
    price = col("quote.market_price")
    values = (col("quote.price_time"), price, col("quantity") * price)
    return quoted_trades.withColumns(dict(zip(PRICE_COLUMNS, values))).drop("quote")


def with_market_price(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Value each trade at its SKU's latest quote at or before the trade, even if it is stale or an outlier."""
    return value_trades(with_asof_quote(trades, to_quote_events(quotes)))


def prune_quote_events(trades: DataFrame, events: DataFrame) -> DataFrame:
    """Prune the quote history to the events needed to price a batch of ``trades``.

    For each SKU, quotes after the last trade are dropped and quotes at or before the first trade are reduced to the
    latest one, ahead of the shuffle. If the batch has too many SKUs to broadcast, all events are returned.
    """
    trade_ranges, metrics = materialize_with_metrics(
        trades.groupBy(xxhash64("sku").alias("sku_hash")).agg(
            F.min("timestamp").alias("first_trade"),
            F.max("timestamp").alias("last_trade"),
        )
    )
    if metrics["count"] > MAX_BROADCAST_KEYS:
        return events.select("sku", "timestamp", "quote")
    return (
        events.join(broadcast(trade_ranges), xxhash64("sku") == col("sku_hash"))
        .where(col("timestamp") <= col("last_trade"))
        .groupBy("sku", greatest("timestamp", "first_trade").alias("timestamp"))
        .agg(F.max("quote").alias("quote"))
    )


def with_point_in_time_price(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Price each trade from the quotes received by trade time, and flag prices that late-arriving quotes change."""
    events = to_quote_events(quotes, "received_at")
    known_from = greatest("timestamp", "received_at")
    known_events = events.select(
        "sku", known_from.alias("timestamp"), col("quote").alias("known")
    )
    return with_asof_quote(
        trades, union_by_name(events.drop("received_at"), known_events)
    ).select(
        *trades.columns,
        col("known.price_time").alias("known_price_time"),
        col("known.market_price").alias("known_price"),
        "quote.market_price",
        _prices_differ("known", "quote").alias("differs"),
    )


def find_restatements(
    trades: DataFrame, old_quotes: DataFrame, new_quotes: DataFrame
) -> DataFrame:
    """Return the trades whose price differs between two sets of quotes, with both valuations."""

    def build_valuation_columns(version: str) -> list[Column]:
        price = col(f"{version}.market_price")
        return [
            col(f"{version}.price_time").alias(f"{version}_price_time"),
            price.alias(f"{version}_price"),
            (col("quantity") * price).alias(f"{version}_value"),
        ]

    old_events = to_quote_events(old_quotes).withColumnRenamed("quote", "old")
    new_events = to_quote_events(new_quotes).withColumnRenamed("quote", "new")
    restated = with_asof_quote(trades, union_by_name(old_events, new_events)).where(
        _prices_differ("old", "new")
    )
    return restated.select(
        *trades.columns,
        *build_valuation_columns("old"),
        *build_valuation_columns("new"),
    )


def _prices_differ(left_column: str, right_column: str) -> Column:
    return ~col(f"{left_column}.market_price").eqNullSafe(
        col(f"{right_column}.market_price")
    )


def with_nearest_price(
    trades: DataFrame,
    clean_quotes: DataFrame,
    tolerance: timedelta = timedelta(hours=168),
) -> DataFrame:
    """Value each trade at the nearest clean quote within ``tolerance`` before or after it. Ties use the earlier one."""
    trade_time = col("timestamp")
    quote = struct("price_time", col("price").alias("market_price"))
    events = clean_quotes.select(
        "sku", col("price_time").alias("timestamp"), quote.alias("quote")
    )
    accumulated = accumulate_events(
        trades,
        events,
        ["sku"],
        "timestamp",
        before=running_max("quote"),
        after=running_min("quote", backward=True),
    )

    def build_candidate(side: str) -> Column:
        distance = F.abs(trade_time - col(f"{side}.price_time"))
        return when(
            distance <= lit(tolerance),
            struct(distance.alias("distance"), col(side).alias("quote")),
        )

    nearest_quote = least(build_candidate("before"), build_candidate("after"))["quote"]
    return value_trades(
        accumulated.rows.select(*trades.columns, nearest_quote.alias("quote"))
    )


def with_trailing_price_stats(trades: DataFrame, clean_quotes: DataFrame) -> DataFrame:
    """Add the count, min, max and mean of the clean quotes in each trade's trailing 24-hour window.

    The window spans the start of the trade's day and the end of the previous day, so each quote is emitted twice:
    at its own timestamp for the forward running aggregates, and at its last in-window instant on the next day for
    the backward ones. This avoids a range join between trades and quotes.
    """
    price_time = col("price_time")
    same_day = clean_quotes.select(
        "sku",
        to_day(price_time).alias("day"),
        price_time.alias("timestamp"),
        col("price").alias("today"),
    )
    previous_day = clean_quotes.select(
        "sku",
        date_add(to_day(price_time), 1).alias("day"),
        (price_time + lit(timedelta(days=1, microseconds=-1))).alias("timestamp"),
        col("price").alias("yesterday"),
    )
    aggregates = {}
    for side, backward in [("today", False), ("yesterday", True)]:
        aggregates[f"{side}_count"] = running_sum(
            col(side).isNotNull().cast("long"), backward=backward
        )
        aggregates[f"{side}_sum"] = running_sum(
            coalesce(side, lit(0.0)), backward=backward
        )
        aggregates[f"{side}_low"] = running_min(side, backward=backward)
        aggregates[f"{side}_high"] = running_max(side, backward=backward)
    dated_trades = trades.withColumn("day", to_day(col("timestamp")))
    accumulated = accumulate_events(
        dated_trades,
        union_by_name(same_day, previous_day),
        ["sku", "day"],
        "timestamp",
        **aggregates,
    )
    quote_count = col("today_count") + col("yesterday_count")
    return accumulated.rows.select(
        *trades.columns,
        quote_count.alias("n_quotes"),
        least("today_low", "yesterday_low").alias("low_price"),
        greatest("today_high", "yesterday_high").alias("high_price"),
        try_divide(col("today_sum") + col("yesterday_sum"), quote_count).alias(
            "mean_price"
        ),
    )
