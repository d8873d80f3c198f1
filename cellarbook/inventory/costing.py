"""FIFO and moving average cost accounting, computed without the usual sequential loop over each SKU's trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lag,
    least,
    lit,
    max_by,
    product,
    signum,
    sort_array,
    struct,
    when,
)

from cellarbook.functions.numbers import is_positive_finite
from cellarbook.functions.times import month_start, quarter_label
from cellarbook.operators.asof import accumulate_events
from cellarbook.operators.joins import broadcast_if_small, splittable_join
from cellarbook.operators.series import SLICE, Series, running_max, running_sum
from cellarbook.prices.quotes import to_quote_events
from cellarbook.session import materialize
from cellarbook.trades.orders import sum_trades, units_for_action


def _aggregate_priced_trades(trades: DataFrame, quotes: DataFrame) -> Series:
    """Sum units ``bought`` and ``sold`` per SKU and timestamp with a valid ``price``, and add running totals."""
    trade_totals = trades.groupBy("sku", "timestamp").agg(
        sum_trades(trades, units_for_action("buy")).alias("bought"),
        sum_trades(trades, units_for_action("sell")).alias("sold"),
    )
    return (
        accumulate_events(
            trade_totals,
            to_quote_events(quotes),
            ["sku"],
            "timestamp",
            quote=running_max("quote"),
        )
        .with_columns(price=col("quote.market_price"))
        .where(is_positive_finite(col("price")))
        .running(bought_so_far=running_sum("bought"), sold_so_far=running_sum("sold"))
    )


def compute_fifo_profit(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute realized FIFO profit per SKU and quarter, matching the nth unit bought to the nth unit sold.

    The matched quantity at quarter end is the lesser of cumulative units bought and sold. Each quarter therefore
    realizes one range of unit numbers, and each row contributes the overlap of its own unit range with that range.
    """
    priced_trades = materialize(
        _aggregate_priced_trades(trades, quotes).rows.select(
            "sku",
            quarter_label(col("timestamp")).alias("quarter"),
            "price",
            "bought",
            "sold",
            "bought_so_far",
            "sold_so_far",
        )
    )
    range_start = col("matched_before")
    range_end = col("matched_by_end")
    matched_ranges = (
        priced_trades.groupBy("sku", "quarter")
        .agg(F.max(least("bought_so_far", "sold_so_far")).alias("matched_by_end"))
        .withColumn(
            "matched_before",
            lag(range_end, default=0).over(
                Window.partitionBy("sku").orderBy("quarter")
            ),
        )
        .where(range_end > range_start)
    )

    def sum_realized_value(side: str) -> Column:
        cumulative_units = col(f"{side}_so_far")
        overlap = least(cumulative_units, range_end) - greatest(
            cumulative_units - col(side), range_start
        )
        return F.sum(greatest(overlap, lit(0)) * col("price"))

    return (
        splittable_join(
            priced_trades.drop("quarter"), broadcast_if_small(matched_ranges), ["sku"]
        )
        .groupBy("sku", "quarter", (range_end - range_start).alias("matched_units"))
        .agg(
            sum_realized_value("sold").alias("proceeds"),
            sum_realized_value("bought").alias("cost"),
        )
        .withColumn("profit", col("proceeds") - col("cost"))
    )


def compute_moving_average_cost(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each SKU's position and moving average entry price at the end of every trading month.

    Positions are running sums. Once they are known, each row is an affine update ``kept * average + added``
    whose coefficients do not depend on the average. Affine updates compose, so the slices of a month are
    reduced in parallel to one update each, and only those are applied sequentially.
    """
    series = _aggregate_priced_trades(trades, quotes)
    position = col("sold_so_far") - col("bought_so_far")
    change = col("sold") - col("bought")
    previous_position = position - change
    resets_average = signum(previous_position) * signum(position) <= 0
    # Fractions of the position entered at the current price and carried at the previous average.
    entry_weight = when(resets_average, 1.0).otherwise(
        greatest(change / position, lit(0.0))
    )
    carryover_weight = when(resets_average, 0.0).otherwise(
        least(previous_position / position, lit(1.0))
    )
    updates = series.sliced.withColumns(
        {
            "month_start": month_start(col("timestamp")),
            "position": position,
            "kept": carryover_weight,
            "added": entry_weight * col("price"),
        }
    )

    partition_cols = [*series.slice_columns, "month_start"]
    later_rows_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(desc("timestamp"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_updates = (
        updates.withColumn(
            "surviving", coalesce(product("kept").over(later_rows_window), lit(1.0))
        )
        .groupBy(*partition_cols)
        .agg(
            product("kept").alias("kept"),
            F.sum(col("added") * col("surviving")).alias("added"),
            max_by("position", "timestamp").alias("position"),
        )
    )
    monthly_updates = slice_updates.groupBy("sku", "month_start").agg(
        product("kept").alias("kept"),
        _apply_cost_changes(
            sort_array(collect_list(struct(SLICE, "kept", "added")))
        ).alias("added"),
        max_by("position", SLICE).alias("position"),
    )
    updates_to_date = collect_list(struct("kept", "added")).over(
        Window.partitionBy("sku").orderBy("month_start")
    )
    average = when(col("position") != 0, _apply_cost_changes(col("changes")))
    return monthly_updates.withColumn("changes", updates_to_date).select(
        "sku", "month_start", "position", average.alias("average_price")
    )


def _apply_cost_changes(changes: Column) -> Column:
    return aggregate(
        changes,
        lit(0.0),
        lambda average, change: change["kept"] * average + change["added"],
    )
