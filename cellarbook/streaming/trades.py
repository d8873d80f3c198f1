"""Streaming jobs that derive trades, inventory and revenue from the message feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from cellarbook.functions.times import to_day, timestamp_literal
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.joins import prune_history, tiled_join
from cellarbook.prices import history
from cellarbook.prices.quotes import to_quote_events
from cellarbook.session import materialize_with_metrics
from cellarbook.sources.store import Store, Transaction
from cellarbook.streaming.feeds import read_message_stream
from cellarbook.streaming.job import StreamJob, advance_clock
from cellarbook.trades.enrichment import with_calendar, with_products
from cellarbook.trades.ledger import append_to_ledger
from cellarbook.trades.orders import (
    TRADE_COLUMNS,
    confirmations,
    count_trades,
    is_trade_candidate,
    readable_orders,
    sum_trades,
    estimate_trace_sizes,
    aggregate_trades,
)
from cellarbook.trades.valuation import value_trades, with_asof_quote

TRADES = "executed_trades"
RECENT_MESSAGES = "recent_messages"
INVENTORY = "inventory"
BRAND_REVENUE = "brand_revenue"


class _TradeJob(StreamJob):
    """Base class for jobs that read only orders and confirmations with a trace ID."""

    def stream(self) -> DataFrame:
        return read_message_stream(self.spark, self.inbox).where(is_trade_candidate())


class ExecutedTrades(_TradeJob):
    """Append a trade for each order and confirmation that arrive within a week of each other.

    A stream-stream join would put all messages of the housekeeping trace in one state partition. Instead,
    the last week of messages is buffered in a table, and skewed traces use the same tiled join as the batch job.
    The table is partitioned by arrival date, and a partition is dropped once its rows can no longer match.
    The feed must be ordered by ``received_at``.
    """

    patience = timedelta(hours=168)

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        orders = readable_orders(batch).select(*TRADE_COLUMNS, "received_at")
        incoming, metrics, stream_time = advance_clock(
            transaction, union_by_name(orders, confirmations(batch, "received_at"))
        )
        buffered = prune_history(
            transaction.read(RECENT_MESSAGES, like=incoming),
            incoming,
            metrics["count"],
            ["trace_id"],
        )
        transaction.append(
            TRADES,
            self._new_pairs(
                union_by_name(incoming.withColumn("is_new", lit(True)), buffered)
            ),
        )

        received_at = col("received_at")
        watermark = stream_time - self.patience
        unexpired_messages = incoming.where(received_at >= timestamp_literal(watermark))
        expired_days = [
            day
            for day in transaction.partitions(RECENT_MESSAGES)
            if day < watermark.date().isoformat()
        ]
        transaction.replace_partitions(
            RECENT_MESSAGES, unexpired_messages, to_day(received_at), expired_days
        )

    def result(self) -> DataFrame:
        return self.store.read(TRADES)

    def _new_pairs(self, messages: DataFrame) -> DataFrame:
        is_order = col("action").isNotNull()
        confirmation_messages = messages.where(~is_order).select(
            "trace_id",
            "transaction_amount",
            col("received_at").alias("confirmed_at"),
            col("is_new").alias("is_newly_confirmed"),
        )
        orders = messages.where(is_order).drop("transaction_amount")
        return (
            tiled_join(
                orders,
                confirmation_messages,
                "trace_id",
                estimate_trace_sizes(messages, is_order),
            )
            .where(col("is_new") | col("is_newly_confirmed"))
            .where(
                F.abs(col("confirmed_at") - col("received_at")) <= lit(self.patience)
            )
            .select(
                *TRADE_COLUMNS,
                "transaction_amount",
                greatest("received_at", "confirmed_at").alias("matched_at"),
            )
        )


class Inventory(_TradeJob):
    """Maintain each SKU's trade count, position and last trade time, with no limit on message lateness."""

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        trades = append_to_ledger(transaction, batch)
        deltas = trades.groupBy("sku").agg(
            count_trades(trades).alias("n_trades"),
            sum_trades(trades, "quantity").alias("inventory"),
            F.max("timestamp").alias("last_trade_time"),
        )
        transaction.merge(
            INVENTORY,
            deltas,
            ["sku"],
            {"n_trades": F.sum, "inventory": F.sum, "last_trade_time": F.max},
        )

    def result(self) -> DataFrame:
        return self.store.read(INVENTORY)


class BrandRevenue(_TradeJob):
    """Maintain sales per quarter and brand, enriching streaming trades with a static flat catalog and typed quotes.

    The quotes are loaded once at job startup and partitioned so that each micro-batch reads only those it needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        catalog: DataFrame,
        quotes: DataFrame,
    ):
        super().__init__(spark, inbox, root)
        self.catalog = catalog
        self.quote_history = Store(spark)
        events, metrics = materialize_with_metrics(
            to_quote_events(quotes), quarters=history.collect_quarters()
        )
        with self.quote_history.transaction() as transaction:
            history.add_quotes(transaction, events, metrics["quarters"])

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        sells = (
            append_to_ledger(transaction, batch)
            .where(col("action") == "sell")
            .drop("trace_id")
        )
        sells, metrics = materialize_with_metrics(
            sells, quarters=history.collect_quarters()
        )
        events = history.read_events_for_trades(
            self.quote_history, sells, metrics["quarters"]
        )
        quarterly_sales = aggregate_trades(
            value_trades(with_asof_quote(sells, events)), "quarter"
        )
        keys = ["quarter", "brand_id", "brand_name"]
        deltas = (
            with_calendar(with_products(quarterly_sales, self.catalog))
            .dropna(subset=keys)
            .groupBy(*keys)
            .agg(
                count_trades(quarterly_sales).alias("n_trades"),
                sum_trades(quarterly_sales, "quantity").alias("units"),
                sum_trades(quarterly_sales, "transaction_value").alias("revenue"),
            )
        )
        transaction.merge(
            BRAND_REVENUE,
            deltas,
            keys,
            dict.fromkeys(("n_trades", "units", "revenue"), F.sum),
        )

    def result(self) -> DataFrame:
        return self.store.read(BRAND_REVENUE)
