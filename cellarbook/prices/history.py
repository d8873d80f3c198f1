"""A stored quote history that supports partition pruning when pricing a batch of trades.

Quotes are partitioned by quarter. A second table holds each SKU's closing quote per quarter, which is all that
trades in later quarters need. A batch therefore scans full partitions only for the quarters of its trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from cellarbook.functions.times import quarter_label
from cellarbook.operators.combining import union_by_name
from cellarbook.sources.store import Snapshot, Transaction
from cellarbook.trades.valuation import prune_quote_events

QUOTES = "quotes"
CLOSING_QUOTES = "closing_quotes"

_EVENTS = """
    sku string, timestamp timestamp_ntz, quote struct<price_time: timestamp_ntz, quote_id: string, market_price: double>
"""


def collect_quarters(condition: Column | None = None) -> Column:
    """Return an aggregate of the distinct quarters of ``timestamp``, optionally filtered by ``condition``."""
    return collect_set(
        _quarter_partition()
        if condition is None
        else when(condition, _quarter_partition())
    )


def add_quotes(
    transaction: Transaction, events: DataFrame, quarters: list[str]
) -> None:
    """Append quote events, which must all fall in ``quarters``. Other partitions are neither read nor rewritten."""
    if not quarters:
        return
    events = events.select("sku", "timestamp", "quote")
    closing_quotes = (
        union_by_name(
            events, transaction.read(CLOSING_QUOTES, like=events, partitions=quarters)
        )
        .groupBy("sku", _quarter_partition())
        .agg(F.max("timestamp").alias("timestamp"), F.max("quote").alias("quote"))
    )
    transaction.append(QUOTES, events, _quarter_partition())
    transaction.replace_partitions(
        CLOSING_QUOTES,
        closing_quotes.select(*events.columns),
        _quarter_partition(),
        quarters,
    )


def read_events_for_trades(
    snapshot: Snapshot, trades: DataFrame, quarters: list[str]
) -> DataFrame:
    """Read the stored quote events needed to price ``trades``, which must all be undated or fall in ``quarters``."""
    last_quarter = max(quarters, default="")
    empty_df = snapshot.spark.createDataFrame([], _EVENTS)
    prior_quarters = [
        q
        for q in snapshot.partitions(CLOSING_QUOTES)
        if q < last_quarter and q not in quarters
    ]
    closing_quotes = snapshot.read(
        CLOSING_QUOTES, like=empty_df, partitions=prior_quarters
    )
    return prune_quote_events(
        trades,
        union_by_name(
            snapshot.read(QUOTES, like=empty_df, partitions=quarters), closing_quotes
        ),
    )


def _quarter_partition() -> Column:
    return quarter_label(col("timestamp"))
