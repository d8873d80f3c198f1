"""Incrementally update a table of valued trades as late orders, confirmations and quotes arrive.

Each trade is stored with its as-of quote. A late quote only needs to be compared with that one, so
affected trades are checked against the load's quotes without rescanning the full history. The table is
partitioned by quarter, and a load overwrites only the partitions with new or repriced trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, greatest, lit, when

from cellarbook.functions.times import quarter_label
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.copies import repeat_rows
from cellarbook.operators.joins import broadcast_if_small, splittable_join
from cellarbook.prices import history
from cellarbook.prices.quotes import to_quote_events
from cellarbook.session import materialize_with_metrics, run_concurrently
from cellarbook.sources.store import NO_PARTITION, Store, partition_label
from cellarbook.trades.ledger import append_to_ledger
from cellarbook.trades.orders import COPIES
from cellarbook.trades.valuation import value_trades, with_asof_quote

TRADES = "trades"


def load_trades(
    store: Store, load_id: str, messages: DataFrame, quotes: DataFrame
) -> list[str]:
    """Apply a load unless ``load_id`` is already committed, and return the quarters that changed."""
    if load_id in store.loads:
        return []
    quarter = partition_label(quarter_label(col("timestamp")))
    with store.transaction(load_id) as transaction:
        (new_events, quote_metrics), (new_trades, trade_metrics) = run_concurrently(
            store.spark,
            lambda: materialize_with_metrics(
                to_quote_events(quotes), quarters=history.collect_quarters()
            ),
            lambda: materialize_with_metrics(
                append_to_ledger(transaction, messages),
                quarters=history.collect_quarters(),
            ),
        )
        history.add_quotes(transaction, new_events, quote_metrics["quarters"])
        stored_events, quote_ranges = run_concurrently(
            store.spark,
            lambda: history.read_events_for_trades(
                store, new_trades, trade_metrics["quarters"]
            ),
            lambda: broadcast_if_small(_get_quote_time_ranges(new_events)),
        )

        def read_trades(quarters: set[str], *, overlapping: bool) -> DataFrame:
            trades = store.read(
                TRADES, like=union_by_name(new_trades, new_events), partitions=quarters
            )
            return (
                splittable_join(trades, quote_ranges, ["sku"], "left")
                .where(_overlaps_new_quotes() == overlapping)
                .select(*trades.columns)
            )

        candidates = read_trades(
            _get_stored_quarters_from(
                store, min(quote_metrics["quarters"], default=None)
            ),
            overlapping=True,
        )
        repriced, reprice_metrics = materialize_with_metrics(
            _reprice_trades(
                candidates, new_trades, union_by_name(new_events, stored_events)
            ),
            changed=collect_set(when(col("is_changed"), quarter)),
        )
        changed_quarters = set(reprice_metrics["changed"])
        rows = union_by_name(
            repriced.where(quarter.isin(*changed_quarters)).drop("is_changed"),
            read_trades(changed_quarters, overlapping=False),
        )
        transaction.replace_partitions(TRADES, rows, quarter, changed_quarters)
    return sorted(changed_quarters)


def _get_quote_time_ranges(events: DataFrame) -> DataFrame:
    return events.groupBy("sku").agg(
        F.min("timestamp").alias("first_quote"), F.max("timestamp").alias("last_quote")
    )


def _overlaps_new_quotes() -> Column:
    """Check whether the time range of a SKU's new quotes overlaps the interval from a trade's stored quote to the trade."""
    has_later_quote = coalesce(col("quote.price_time") > col("last_quote"), lit(False))
    return (
        coalesce(col("timestamp") >= col("first_quote"), lit(False)) & ~has_later_quote
    )


def _get_stored_quarters_from(store: Store, first_quarter: str | None) -> set[str]:
    """Return the partitions that new quotes can affect: ``first_quarter`` onward, excluding null timestamps."""
    if first_quarter is None:
        return set()
    return {
        quarter
        for quarter in store.partitions(TRADES)
        if quarter != NO_PARTITION and quarter >= first_quarter
    }


def _reprice_trades(
    stored_trades: DataFrame, new_trades: DataFrame, events: DataFrame
) -> DataFrame:
    """Return stored and new trades with their as-of ``quote``, flagging new or repriced rows as ``is_changed``."""
    stored_trades = stored_trades.withColumnRenamed("quote", "stored_quote").withColumn(
        "is_stored", lit(True)
    )
    latest_quote = greatest("quote", "stored_quote")
    is_changed = col("is_stored").isNull() | ~latest_quote.eqNullSafe(
        col("stored_quote")
    )
    quoted_trades = with_asof_quote(union_by_name(stored_trades, new_trades), events)
    return quoted_trades.select(
        *new_trades.columns, latest_quote.alias("quote"), is_changed.alias("is_changed")
    )


def read_stored_trades(store: Store) -> DataFrame:
    """Return one row per valued trade from all committed loads, with its ``quarter``."""
    return repeat_rows(value_trades(store.read(TRADES)), COPIES).withColumn(
        "quarter", quarter_label(col("timestamp"))
    )
