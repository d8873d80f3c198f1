"""Gateway jobs that run on an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.desk import Desk
from cellarbook.gateway import sketches, traces
from cellarbook.sources.store import save_table


def trace_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each trace, identifying unconfirmed orders and orphaned confirmations."""
    return traces.summarize_lifecycles(Desk(spark, folder).messages)


def confirmation_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact weekly percentiles of order-to-confirmation latency."""
    return traces.compute_weekly_latency(Desk(spark, folder).messages)


def open_order_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily peak number of orders concurrently awaiting confirmation."""
    return traces.compute_daily_backlog(Desk(spark, folder).messages)


def log_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Detect outages: periods of over 30 minutes in which the gateway logged nothing."""
    return traces.find_message_gaps(Desk(spark, folder).messages)


def approx_distinct_traces(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct traces and ordered SKUs per period."""
    daily_sketches = save_table(
        sketches.DAILY_SKETCHES_TABLE,
        sketches.daily_sketches(Desk(spark, folder).messages),
        output,
    )
    return sketches.estimate_distinct_per_period(daily_sketches)


def approx_heavy_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 20 most ordered SKUs, with memory usage independent of SKU cardinality."""
    return sketches.estimate_top_skus(Desk(spark, folder).messages)
