"""Resample irregular quotes into validity intervals, daily bars and regular time series.

Windows partitioned only by SKU run over one row per day, week or month, so partition size is bounded
by the date range regardless of how many quotes a SKU has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from cellarbook.functions.times import (
    to_day,
    month_start,
    month_sequence,
    seconds_between,
    week_start,
    week_sequence,
)
from cellarbook.operators.series import Series, running_max, running_min, running_sum
from cellarbook.prices.quotes import get_prevailing_quotes
from cellarbook.session import materialize


def build_validity_intervals(events: DataFrame) -> DataFrame:
    """Build constant-price intervals ``[valid_from, valid_to)``. Each SKU's last interval is open-ended."""
    time = col("price_time")
    price = col("market_price")
    return (
        Series.of(
            get_prevailing_quotes(events).drop("quote_id"), ["sku"], ["price_time"]
        )
        .running(
            previous=running_max(struct(time, price), exclusive=True),
            remaining=running_sum(lit(1), backward=True),
        )
        .where(
            col("previous").isNull() | ~price.eqNullSafe(col("previous.market_price"))
        )
        .running(
            next=running_min(struct(time, "remaining"), backward=True, exclusive=True)
        )
        .rows.select(
            "sku",
            time.alias("valid_from"),
            col("next.price_time").alias("valid_to"),
            price,
            (col("remaining") - coalesce("next.remaining", lit(0))).alias("n_quotes"),
        )
    )


def build_daily_bars(clean_quotes: DataFrame) -> DataFrame:
    """Build an OHLC bar for each SKU and day with quotes, including the previous bar's close."""
    bars = clean_quotes.groupBy("sku", to_day(col("price_time")).alias("day")).agg(
        min_by("price", "price_time").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", "price_time").alias("close_price"),
        count("*").alias("n_quotes"),
    )
    return bars.withColumn(
        "previous_close",
        lag("close_price").over(Window.partitionBy("sku").orderBy("day")),
    )


def get_monthly_closes(events: DataFrame) -> DataFrame:
    """Return ``sku, month_start, quote`` for the latest quote event per SKU and month."""
    month = month_start(col("timestamp")).alias("month_start")
    return events.groupBy("sku", month).agg(F.max("quote").alias("quote"))


def resample_weekly(clean_quotes: DataFrame) -> DataFrame:
    """Forward-fill prices to one row per SKU and week, from its first quote through the latest quote of any SKU."""
    weekly_closes = materialize(
        clean_quotes.groupBy(
            "sku", week_start(col("price_time")).alias("quoted_week")
        ).agg(
            F.max("price_time").alias("price_time"),
            max_by("price", "price_time").alias("price"),
            count("*").alias("n_quotes"),
        )
    )
    next_week = lead("quoted_week").over(
        Window.partitionBy("sku").orderBy("quoted_week")
    )
    final_week = weekly_closes.agg(F.max("quoted_week")).scalar()
    with_next_week = weekly_closes.withColumn("next_week", next_week)
    intervals = with_next_week.withColumn(
        "last_week", coalesce(date_sub("next_week", 7), final_week)
    )
    weeks = intervals.withColumn(
        "week_start", explode(week_sequence(col("quoted_week"), col("last_week")))
    )
    n_quotes = when(col("week_start") == col("quoted_week"), col("n_quotes")).otherwise(
        0
    )
    return weeks.select(
        "sku", "week_start", "price_time", "price", n_quotes.alias("n_quotes")
    )


def compute_time_weighted_means(clean_quotes: DataFrame) -> DataFrame:
    """Compute the mean price per SKU and month, weighting each quote by how long it was valid.

    A SKU's last quote is valid until the end of the month containing the latest quote of any SKU.
    """
    series = Series.of(
        clean_quotes.select("sku", "price_time", "price"), ["sku"], ["price_time"]
    )
    start = col("price_time")
    end = col("end")
    month = col("month_start")
    final_month_end = series.rows.agg(
        add_months(month_start(F.max(start)), 1).cast("timestamp_ntz")
    ).scalar()
    with_next_time = series.running(
        next_time=running_min(start, backward=True, exclusive=True)
    ).rows
    intervals = with_next_time.withColumn("end", coalesce("next_time", final_month_end))
    overlap_seconds = seconds_between(
        greatest(start, month.cast("timestamp_ntz")),
        least(end, add_months(month, 1).cast("timestamp_ntz")),
    )
    return (
        intervals.withColumn(
            "month_start", explode(month_sequence(month_start(start), month_start(end)))
        )
        .withColumn("seconds", overlap_seconds)
        .where(month.cast("timestamp_ntz") < end)
        .groupBy("sku", "month_start")
        .agg(
            F.sum("seconds").alias("covered_seconds"),
            (F.sum(col("price") * col("seconds")) / F.sum("seconds")).alias(
                "mean_price"
            ),
        )
    )
