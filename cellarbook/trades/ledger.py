"""Match orders with confirmations across loads, regardless of lateness or arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, when, xxhash64

from cellarbook.operators.combining import union_by_name
from cellarbook.operators.joins import prune_history, splittable_join
from cellarbook.session import materialize_with_metrics
from cellarbook.sources.store import Transaction, partition_label
from cellarbook.trades.orders import (
    COPIES,
    TRADE_COLUMNS,
    count_confirmations,
    get_traced_orders,
)

LEDGER = "order_ledger"
# Stored traces are hash-partitioned by trace ID. A store's bucket count is fixed on first write.
TRACE_BUCKETS_SETTING = "spark.cellarbook.traceBuckets"
TRACE_BUCKETS = 16


def append_trace_history(
    transaction: Transaction, table: str, df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append ``df`` to a table bucketed by trace ID. Return the materialized rows and their traces' existing rows.

    A trace ID can recur at any time, so rows never expire. To limit the cost, only the buckets of the incoming
    traces are read, and nearly all unrelated traces are filtered out before any shuffle.
    """
    configured_buckets = int(
        transaction.spark.conf.get(TRACE_BUCKETS_SETTING, str(TRACE_BUCKETS))
    )
    bucket = pmod(
        xxhash64("trace_id"),
        lit(transaction.notes.setdefault("trace_buckets", configured_buckets)),
    )
    new_rows, metrics = materialize_with_metrics(
        df, buckets=collect_set(partition_label(bucket))
    )
    stored_rows = transaction.read(table, like=new_rows, partitions=metrics["buckets"])
    transaction.append(table, new_rows, bucket)
    return new_rows, prune_history(
        stored_rows, new_rows, metrics["count"], ["trace_id"]
    )


def append_to_ledger(transaction: Transaction, messages: DataFrame) -> DataFrame:
    """Append a load's messages to the ledger, and return the new trades with their ``copies`` counts.

    The ledger has one row per parsable order, plus one row per trace and load with its confirmation
    count. A new order produces one trade per confirmation to date; an existing order produces one per
    new confirmation.
    """
    orders = get_traced_orders(messages).select(*TRADE_COLUMNS)
    new_rows, stored_rows = append_trace_history(
        transaction, LEDGER, union_by_name(orders, count_confirmations(messages))
    )
    ledger = new_rows.withColumn("is_new", lit(True)).unionByName(
        stored_rows.withColumn("is_new", lit(False))
    )
    is_new = col("is_new")
    is_order = col(COPIES).isNull()
    confirmation_counts = (
        ledger.where(~is_order)
        .groupBy("trace_id")
        .agg(
            F.sum(COPIES).alias("so_far"),
            F.sum(when(is_new, col(COPIES))).alias("added"),
        )
    )
    trade_count = when(is_new, col("so_far")).otherwise(col("added"))
    confirmed_orders = splittable_join(
        ledger.where(is_order), confirmation_counts, ["trace_id"]
    )
    return confirmed_orders.select(*TRADE_COLUMNS, trade_count.alias(COPIES)).where(
        col(COPIES).isNotNull()
    )
