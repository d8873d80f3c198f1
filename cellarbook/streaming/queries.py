"""Streaming jobs, backfilled from an archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.desk import Desk
from cellarbook.session import create_scratch_folder
from cellarbook.streaming.backfill import backfill, backfill_log
from cellarbook.streaming.job import StreamJob
from cellarbook.streaming.logs import LogRecords
from cellarbook.streaming.messages import DistinctMessages, FeedLag, OverdueOrders
from cellarbook.streaming.orders import HourlyOrderFlow, OrderBursts
from cellarbook.streaming.prices import LatestPrices, PricedOrders
from cellarbook.streaming.trades import BrandRevenue, ExecutedTrades, Inventory


def stream_log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse rotated log files as they arrive, reassembling entries that span file boundaries."""
    return backfill_log(_create_job(LogRecords, spark), Desk(spark, folder).log_files)


def stream_executed_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Join orders and confirmations that arrive within a week of each other."""
    return _backfill_messages(_create_job(ExecutedTrades, spark), folder)


def stream_distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered messages to avoid double-counting trades downstream."""
    return _backfill_messages(_create_job(DistinctMessages, spark), folder)


def stream_hourly_order_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate order flow per SKU and hour, excluding messages that arrive too late."""
    return _backfill_messages(_create_job(HourlyOrderFlow, spark), folder)


def stream_order_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of orders per SKU, using a 30-minute session gap."""
    return _backfill_messages(_create_job(OrderBursts, spark), folder)


def stream_overdue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raise an alert when an order has no confirmation 15 minutes after it arrived."""
    return _backfill_messages(_create_job(OverdueOrders, spark), folder)


def stream_feed_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly feed lag relative to the gateway's event time."""
    return _backfill_messages(_create_job(FeedLag, spark), folder)


def stream_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Update each SKU's inventory as orders and confirmations arrive."""
    return _backfill_messages(_create_job(Inventory, spark), folder)


def stream_brand_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain quarterly brand revenue, enriching streaming trades with the static catalog and quotes."""
    archive = Desk(spark, folder)
    job = _create_job(BrandRevenue, spark, archive.catalog, archive.quotes)
    return _backfill_messages(job, folder)


def stream_latest_price(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest quote per SKU as price files arrive, tolerating out-of-order rows."""
    job = _create_job(LatestPrices, spark)
    return backfill(job, {job.inbox: Desk(spark, folder).market_prices})


def stream_priced_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Value each order on arrival from the live quote feed, without revising it later."""
    archive = Desk(spark, folder)
    job = _create_job(PricedOrders, spark)
    return backfill(
        job,
        {
            f"{job.inbox}/messages": archive.messages,
            f"{job.inbox}/prices": archive.market_prices,
        },
    )


def _create_job(
    job_type: type[StreamJob], spark: SparkSession, *tables: DataFrame
) -> StreamJob:
    return job_type(
        spark,
        create_scratch_folder(spark, "inbox"),
        create_scratch_folder(spark, job_type.__name__),
        *tables,
    )


def _backfill_messages(job: StreamJob, folder: str) -> DataFrame:
    return backfill(job, {job.inbox: Desk(job.spark, folder).messages})
