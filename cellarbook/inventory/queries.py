"""Inventory jobs that run on an archive folder."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cellarbook.desk import Desk
from cellarbook.inventory import costing, positions, risk
from cellarbook.prices.quotes import get_valid_quote_events
from cellarbook.prices.resampling import get_monthly_closes
from cellarbook.sources.store import Store
from cellarbook.trades.enrichment import save_fact_table


def ending_inventory(
    spark: SparkSession,
    folder: str,
    *,
    output: str | None = None,
    cutoff: datetime = positions.DEFAULT_CUTOFF,
    skus: Sequence[str] | None = None,
    saved: str | None = None,
) -> DataFrame:
    """Report positions at the cutoff for ``skus`` (default: the watch list) from the saved trade fact table.

    The fact table is built first, unless ``saved`` points to the output folder of a run that already published it.
    """
    tables = Desk(spark, folder)
    store = Store(spark, output)
    if saved is None:
        with store.transaction() as transaction:
            save_fact_table(transaction, tables.counted_facts())
    watch_list_df = (
        tables.watch_list if skus is None else positions.watch_list(spark, skus)
    )
    return positions.build_report_from_saved_trades(
        saved or store.root.uri, watch_list_df, cutoff, store.root.uri
    )


def position_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute one-week value at risk at the cutoff, per brand and overall, from a year of price history."""
    tables = Desk(spark, folder)
    return risk.value_at_risk(
        tables.counted_trades,
        get_valid_quote_events(tables.market_prices),
        tables.catalog,
    )


def daily_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running balance per SKU and trading day."""
    return positions.compute_daily_positions(Desk(spark, folder).counted_trades)


def negative_inventory_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which a SKU's end-of-day position stayed below zero."""
    return positions.find_negative_periods(daily_positions(spark, folder))


def inventory_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """Split each position at the cutoff by the age of its open trades."""
    return positions.compute_inventory_ageing(Desk(spark, folder).counted_trades)


def month_end_inventory_value(spark: SparkSession, folder: str) -> DataFrame:
    """Value every position at each month end using the latest market price as of that date."""
    tables = Desk(spark, folder)
    monthly_closes = get_monthly_closes(get_valid_quote_events(tables.market_prices))
    return positions.compute_month_end_values(tables.counted_trades, monthly_closes)


def fifo_realized_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute profit per SKU and quarter, matching bought and sold units first in, first out."""
    tables = Desk(spark, folder)
    return costing.compute_fifo_profit(tables.counted_trades, tables.quotes)


def average_cost_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each SKU's open position and moving average entry price."""
    tables = Desk(spark, folder)
    return costing.compute_moving_average_cost(tables.counted_trades, tables.quotes)
