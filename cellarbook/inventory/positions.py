"""Positions over time. There is no opening balance, so a position may be negative.

Trades are aggregated by day or month before any window function runs, so the size of each SKU's window
partition is bounded by the date range, regardless of trade volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    struct,
    when,
)

from cellarbook.functions.times import (
    to_day,
    timestamp_literal,
    month_start,
    month_sequence,
)
from cellarbook.operators.joins import splittable_join
from cellarbook.session import materialize
from cellarbook.sources.formats import CSV
from cellarbook.sources.manifest import read_published
from cellarbook.sources.store import Store, Transaction
from cellarbook.trades.enrichment import FACT_TABLE
from cellarbook.trades.orders import sum_trades, units_for_action

ENDING_INVENTORY_TABLE = "ending_inventory"
# Cutoff and ordered SKU list for the standard inventory report.
DEFAULT_CUTOFF = datetime(2025, 2, 1)
DEFAULT_SKUS = (
    "WINE-OPU-001",
    "WINE-OPU-003",
    "WINE-LAF-004",
    "WHKY-GLE-018",
    "BRBN-MAK-024",
)
# Age band labels and their inclusive upper bounds in days.
AGE_BANDS = {"1-30": 30, "31-90": 90, "91-365": 365}
OLDEST_BAND = "366+"


def watch_list(spark: SparkSession, skus: Sequence[str] = DEFAULT_SKUS) -> DataFrame:
    """Build a ``sku, list_position`` DataFrame from ``skus``, deduplicating while preserving order."""
    distinct_skus = list(dict.fromkeys(skus))
    list_positions = pa.array(range(1, len(distinct_skus) + 1), pa.int64())
    return spark.createDataFrame(
        pa.table(
            {
                "sku": pa.array(distinct_skus, pa.string()),
                "list_position": list_positions,
            }
        )
    )


def before_cutoff(trades: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Filter to trades strictly before ``cutoff``."""
    return trades.where(col("timestamp") < timestamp_literal(cutoff))


def compute_net_positions(trades: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``ending_inventory`` grouped by SKU and any additional ``group_cols``."""
    return trades.groupBy("sku", *group_cols).agg(
        sum_trades(trades, "quantity").alias(ENDING_INVENTORY_TABLE)
    )


def filter_watch_list_trades(trades: DataFrame, watch_list_df: DataFrame) -> DataFrame:
    """Filter trades to the SKUs on a :func:`watch_list` and add their ``list_position``."""
    return splittable_join(trades, watch_list_df, ["sku"])


def ending_inventory(
    trades: DataFrame, watch_list_df: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the position at ``cutoff`` for each watch list SKU with at least one earlier trade."""
    positions = compute_net_positions(
        filter_watch_list_trades(before_cutoff(trades, cutoff), watch_list_df),
        "list_position",
    )
    return positions.select("sku", ENDING_INVENTORY_TABLE, "list_position")


def sort_by_watch_list(inventory: DataFrame) -> DataFrame:
    """Sort :func:`ending_inventory` in watch list order."""
    return inventory.orderBy("list_position", "sku")


def save_inventory_report(transaction: Transaction, inventory: DataFrame) -> None:
    """Write :func:`ending_inventory` as CSV in watch list order, naming the total column "ending inventory"."""
    report = sort_by_watch_list(inventory).select(
        "sku", col(ENDING_INVENTORY_TABLE).alias("ending inventory")
    )
    transaction.replace(ENDING_INVENTORY_TABLE, report, CSV)


def build_report_from_saved_trades(
    source_path: str,
    watch_list_df: DataFrame,
    cutoff: datetime = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Build the inventory report using only the trade fact table published under ``source_path``.

    The report is written to the ``output`` store and returned in list order. A missing table raises ``InputError``.
    """
    spark = watch_list_df.sparkSession
    inventory = materialize(
        ending_inventory(
            read_published(spark, source_path, FACT_TABLE), watch_list_df, cutoff
        )
    )
    with Store(spark, output).transaction() as transaction:
        save_inventory_report(transaction, inventory)
    return sort_by_watch_list(inventory)


def compute_daily_flows(trades: DataFrame) -> DataFrame:
    """Sum units bought and sold per SKU and trading day."""
    return (
        trades.where(col("timestamp").isNotNull())
        .groupBy("sku", to_day(col("timestamp")).alias("day"))
        .agg(
            sum_trades(trades, units_for_action("buy")).alias("units_bought"),
            sum_trades(trades, units_for_action("sell")).alias("units_sold"),
        )
    )


def compute_daily_positions(trades: DataFrame) -> DataFrame:
    """Add the end-of-day ``position`` to the output of :func:`compute_daily_flows`."""
    change = col("units_sold") - col("units_bought")
    return compute_daily_flows(trades).withColumn(
        "position", F.sum(change).over(Window.partitionBy("sku").orderBy("day"))
    )


def find_negative_periods(positions: DataFrame) -> DataFrame:
    """Find periods where :func:`compute_daily_positions` stays negative. ``end_day`` is the recovery day, or null."""
    is_negative = col("position") < 0
    newest_first_window = Window.partitionBy("sku").orderBy(desc("day"))
    # Gaps and islands: all days in a negative period share the next non-negative day, so use it as the group key.
    with_end_day = positions.withColumn(
        "end_day", F.min(when(~is_negative, col("day"))).over(newest_first_window)
    )
    negative_periods = (
        with_end_day.where(is_negative)
        .groupBy("sku", "end_day")
        .agg(
            F.min("day").alias("start_day"),
            F.min("position").alias("lowest_position"),
            F.min(struct("position", "day"))["day"].alias("lowest_day"),
            count("*").alias("n_trading_days"),
        )
    )
    return negative_periods.select(
        "sku", "start_day", "end_day", "lowest_position", "lowest_day", "n_trading_days"
    )


def compute_inventory_ageing(
    trades: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Split each position at ``cutoff`` into age bands. Units are matched FIFO, so the newest remain open."""
    bought = col("units_bought")
    sold = col("units_sold")
    position = col("position")
    final_position = F.sum(sold - bought).over(Window.partitionBy("sku"))
    daily_flows = compute_daily_flows(before_cutoff(trades, cutoff)).withColumn(
        "position", final_position
    )
    units = when(position > 0, sold).otherwise(bought)
    newer_units = (
        F.sum(units).over(Window.partitionBy("sku").orderBy(desc("day"))) - units
    )
    age = datediff(lit(cutoff.date()), "day")
    band = coalesce(
        *(when(age <= max_age, label) for label, max_age in AGE_BANDS.items()),
        lit(OLDEST_BAND),
    )
    open_units = col("still_open")
    return (
        daily_flows.withColumn(
            "still_open", least(units, F.abs(position) - newer_units)
        )
        .where(open_units > 0)
        .groupBy("sku", band.alias("age_band"))
        .agg(
            F.sum(when(position > 0, open_units).otherwise(-open_units)).alias(
                "open_units"
            ),
            F.min("day").alias("oldest_day"),
        )
    )


def compute_month_end_values(trades: DataFrame, monthly_closes: DataFrame) -> DataFrame:
    """Value each SKU's position at every month end since its first trade, forward-filling closing prices."""
    monthly_changes = materialize(
        trades.where(col("timestamp").isNotNull())
        .groupBy("sku", month_start(col("timestamp")).alias("month_start"))
        .agg(sum_trades(trades, "quantity").alias("change"))
    )
    month_window = Window.partitionBy("sku").orderBy("month_start")
    snapshots = monthly_changes.join(
        monthly_closes, ["sku", "month_start"], "full"
    ).select(
        "sku",
        "month_start",
        F.sum("change").over(month_window).alias("position"),
        F.max("quote").over(month_window).alias("quote"),
        add_months(lead("month_start").over(month_window), -1).alias("last_month"),
    )
    position_intervals = snapshots.where(col("position").isNotNull()).withColumn(
        "last_month",
        least("last_month", monthly_changes.agg(F.max("month_start")).scalar()),
    )
    price = col("quote.market_price")
    return position_intervals.select(
        "sku",
        explode(month_sequence(col("month_start"), col("last_month"))).alias(
            "month_start"
        ),
        "position",
        "quote.price_time",
        price.alias("price"),
        (col("position") * price).alias("inventory_value"),
    )
