"""Upsert quotes and corrections, keeping the most recently received row per quote id.

The stored table is partitioned by arrival quarter. Corrections affect recent quotes, so a merge leaves
most partitions untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cellarbook.functions.times import quarter_label
from cellarbook.operators.combining import aggregate_by, union_by_name
from cellarbook.prices.quotes import (
    UNREADABLE_TIME,
    normalize_price_tables,
    extract_quote_sku,
)
from cellarbook.sources.store import Store

QUOTES = "current_quotes"
UNMERGED_QUOTES = "unmerged_quotes"

_MERGE_AGGREGATES = {"latest": F.max, "n_deliveries": F.sum}
_QUARANTINE_COLUMNS = (
    "quote_id",
    "timestamp",
    UNREADABLE_TIME,
    "price_usd",
    "file_name",
    "received_at",
)


def merge_prices(
    store: Store, load_id: str, prices: DataFrame, *, corrections: bool
) -> None:
    """Upsert a batch of price rows, skipping it if ``load_id`` has already been merged.

    Loads may arrive in any order. Rows marked as ``corrections`` take precedence when ``received_at`` is tied.
    Rows with a null id or an unparseable timestamp are quarantined.
    """
    if load_id in store.loads:
        return
    quarter = quarter_label(col("latest.received_at"))
    with store.transaction(load_id) as transaction:
        transaction.merge(
            QUOTES,
            _prepare_upsert_rows(prices, corrections),
            ["quote_id"],
            _MERGE_AGGREGATES,
            quarter,
        )
        transaction.append(
            UNMERGED_QUOTES,
            normalize_price_tables(prices)
            .where(~_is_mergeable())
            .select(*_QUARANTINE_COLUMNS),
        )


def read_stored_quotes(store: Store) -> DataFrame:
    """Read the current row and delivery count for each quote id."""
    return _select_current_quotes(store.read(QUOTES))


def apply_corrections(prices: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge prices and corrections without a store, giving the same result as :func:`read_stored_quotes`."""
    deliveries = union_by_name(
        _prepare_upsert_rows(prices, corrections=False),
        _prepare_upsert_rows(corrections, corrections=True),
    )
    return _select_current_quotes(
        aggregate_by(deliveries, ["quote_id"], _MERGE_AGGREGATES)
    )


def _is_mergeable() -> Column:
    return col("quote_id").isNotNull() & col(UNREADABLE_TIME).isNull()


def _prepare_upsert_rows(prices: DataFrame, corrections: bool) -> DataFrame:
    version = struct(
        "received_at", lit(corrections).alias("is_correction"), "timestamp", "price_usd"
    )
    mergeable = normalize_price_tables(prices).where(_is_mergeable())
    return mergeable.select(
        "quote_id", version.alias("latest"), lit(1).cast("long").alias("n_deliveries")
    )


def _select_current_quotes(merged: DataFrame) -> DataFrame:
    sku = extract_quote_sku(col("quote_id")).alias("sku")
    return merged.select(
        "quote_id",
        sku,
        "latest.timestamp",
        "latest.price_usd",
        "latest.received_at",
        "n_deliveries",
    )
