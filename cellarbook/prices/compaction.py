"""Compact small price files into a table with a single schema, partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    when,
)

from cellarbook.errors import IntegrityError
from cellarbook.functions.numbers import sum_or_zero
from cellarbook.functions.times import month_label
from cellarbook.prices.quotes import UNREADABLE_TIME, normalize_price_tables
from cellarbook.session import materialize_with_metrics
from cellarbook.sources.price_files import read_price_files
from cellarbook.sources.store import Store

PRICE_ARCHIVE = "price_archive"
COMPACTED_FILES = "compacted_price_files"
UNDATED = "undated"

# The table schema, excluding the month partition column. Columns missing from a file are null.
ARCHIVE_COLUMNS = {
    "quote_id": "string",
    "sku": "string",
    "timestamp": "timestamp_ntz",
    UNREADABLE_TIME: "string",
    "price_usd": "double",
    "venue": "string",
    "file_name": "string",
    "received_at": "timestamp_ntz",
}


def compact_price_files(store: Store, folder: str) -> list[str]:
    """Load all rows from the uncompacted files in ``folder`` and return the affected month partitions.

    Those partitions are rewritten and rebalanced by size. The source file names are recorded in the same commit,
    so the load is idempotent and safe to restart. If the number of rows added differs from the row count in the
    Parquet footers, nothing is published and :class:`IntegrityError` is raised.
    """
    compacted_files = (
        store.read(COMPACTED_FILES) if COMPACTED_FILES in store.table_names() else None
    )
    files = read_price_files(store.spark, folder, compacted_files)
    if not files.tables:
        return []
    prices = normalize_price_tables(*files.tables)
    month = col("month")
    columns = [
        (col(name) if name in prices.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in ARCHIVE_COLUMNS.items()
    ]
    incoming, metrics = materialize_with_metrics(
        prices.select(
            *columns,
            coalesce(month_label(col("timestamp")), lit(UNDATED)).alias("month"),
        ),
        months=collect_set(month),
    )
    months = sorted(metrics["months"])
    existing = store.read(PRICE_ARCHIVE, like=incoming, partitions=months)
    with store.transaction() as transaction:
        transaction.append(COMPACTED_FILES, files.names)
        transaction.replace_partitions(
            PRICE_ARCHIVE,
            existing.unionByName(incoming).hint("rebalance", month),
            month,
            months,
        )
        n_added = (
            transaction.read(PRICE_ARCHIVE, partitions=months).count()
            - existing.count()
        )
        if n_added != files.n_rows:
            raise IntegrityError(
                f"The new files in {folder} hold {files.n_rows} rows, but {n_added} were archived"
            )
    return months


def summarize_by_month(archive: DataFrame) -> DataFrame:
    """Return summary statistics and the source file count for each month of the compacted table."""
    price = col("price_usd")
    return archive.groupBy("month").agg(
        count("*").alias("n_rows"),
        count("venue").alias("n_with_venue"),
        count_distinct("file_name").alias("n_source_files"),
        count_distinct("sku").alias("n_skus"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        sum_or_zero(when(F.abs(price) < float("inf"), price)).alias("price_total"),
    )
