"""The fact table: trades with product data, market price, value and calendar fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    weekofyear,
    year,
)

from cellarbook.functions.times import quarter_label
from cellarbook.operators.copies import repeat_rows_with_index
from cellarbook.operators.joins import splittable_join
from cellarbook.operators.nested import column_named
from cellarbook.session import materialize_as_parquet
from cellarbook.sources.formats import CSV
from cellarbook.sources.store import Transaction
from cellarbook.trades import orders
from cellarbook.trades.valuation import PRICE_COLUMNS, with_market_price

FACT_TABLE = "final_clean_dataset"


def with_calendar(trades: DataFrame) -> DataFrame:
    """Add the calendar ``year`` and ``quarter`` and the ISO ``week``: 2024-12-30 is in 2024, week 1."""
    timestamp = col("timestamp")
    return trades.withColumns(
        {
            "year": year(timestamp),
            "quarter": quarter_label(timestamp),
            "week": weekofyear(timestamp),
        }
    )


def with_products(trades: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join the product columns, except ``id`` and the vintage ``year``, which would clash with the trade year.

    Unmatched SKUs get null product columns. Duplicate SKUs in the catalog produce duplicate trades.
    """
    return splittable_join(
        trades,
        catalog.where(col("sku").isNotNull()).drop("id", "year"),
        ["sku"],
        "left",
    )


def counted_facts(
    messages: DataFrame, catalog: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Build one fact row per order, with its ``copies`` count. Pricing runs before the catalog join widens the rows."""
    priced_trades = with_market_price(orders.counted_trades(messages), quotes)
    return with_calendar(with_products(priced_trades, catalog)).select(
        "timestamp",
        lit("ORDER").alias("message_type"),
        "trace_id",
        "action",
        "sku",
        "quantity",
        *(column_named(name) for name in catalog.columns if name not in ("id", "sku")),
        *PRICE_COLUMNS,
        "quarter",
        "week",
        orders.COPIES,
    )


def materialize_facts_with_ids(facts: DataFrame) -> DataFrame:
    """Materialize :func:`counted_facts` with row IDs that are stable across task retries."""
    return materialize_as_parquet(
        facts.withColumn("_row", monotonically_increasing_id())
    )


def sort_for_export(facts_with_ids: DataFrame) -> DataFrame:
    """Expand the output of :func:`materialize_facts_with_ids` to one row per trade and sort it.

    Rows are ordered by trace, then newest quote first, with unpriced trades last. The row ID and copy index
    are the final sort keys, so a skewed trace's identical rows can be distributed across tasks.
    """
    sort_keys = [
        "trace_id",
        desc_nulls_last("price_time"),
        "timestamp",
        "_row",
        orders.COPIES,
    ]
    return (
        repeat_rows_with_index(facts_with_ids, orders.COPIES)
        .orderBy(*sort_keys)
        .drop("_row", orders.COPIES)
    )


def save_fact_table(transaction: Transaction, facts: DataFrame) -> DataFrame:
    """Write :func:`counted_facts` as sorted CSV with one row per trade, and return the materialized input."""
    facts_with_ids = materialize_facts_with_ids(facts)
    transaction.replace(FACT_TABLE, sort_for_export(facts_with_ids), CSV)
    return facts_with_ids.drop("_row")
