"""Streaming jobs that aggregate orders by event time. Input must be ordered by ``received_at``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from cellarbook.functions.times import hour_start, timestamp_literal, period_index
from cellarbook.operators.combining import aggregate_by, union_by_name
from cellarbook.session import materialize
from cellarbook.sources.store import Transaction
from cellarbook.streaming.feeds import read_message_stream
from cellarbook.streaming.job import StreamJob, advance_clock
from cellarbook.trades.orders import TRADE_COLUMNS, readable_orders, units_for_action

OPEN_HOURS = "open_hours"
CLOSED_HOURS = "closed_hours"
QUARANTINED_ORDERS = "orders_set_aside"
OPEN_BURSTS = "open_bursts"
CLOSED_BURSTS = "closed_bursts"

# Orders that arrive more than this long after their event time are excluded from the aggregates.
ALLOWED_LATENESS = timedelta(hours=24)


def _is_within_allowed_lateness() -> Column:
    """Check lateness per order instead of using a watermark, so the result is independent of batch boundaries."""
    return coalesce(
        col("received_at") <= col("timestamp") + lit(ALLOWED_LATENESS), lit(False)
    )


class HourlyOrderFlow(StreamJob):
    """Count orders and units per SKU and hour, and quarantine orders that are too late or have no timestamp.

    An hourly window is closed, and never reprocessed, once no order within the allowed lateness can fall into it.
    """

    def stream(self) -> DataFrame:
        return readable_orders(read_message_stream(self.spark, self.inbox)).select(
            *TRADE_COLUMNS, "received_at"
        )

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        batch, _, clock = advance_clock(transaction, batch)
        transaction.append(
            QUARANTINED_ORDERS, batch.where(~_is_within_allowed_lateness())
        )
        measures = {
            "n_orders": lit(1),
            "units_bought": units_for_action("buy"),
            "units_sold": units_for_action("sell"),
        }
        hour = hour_start(col("timestamp")).alias("hour_start")
        orders = (
            batch.where(_is_within_allowed_lateness())
            .withColumns(measures)
            .select("sku", hour, *measures)
        )
        partial_totals = union_by_name(
            orders, transaction.read(OPEN_HOURS, like=orders)
        )
        hourly_totals = materialize(
            aggregate_by(
                partial_totals, ["sku", "hour_start"], dict.fromkeys(measures, F.sum)
            )
        )

        is_closed = col("hour_start") <= timestamp_literal(
            clock - ALLOWED_LATENESS - timedelta(hours=1)
        )
        transaction.replace(OPEN_HOURS, hourly_totals.where(~is_closed))
        transaction.append(CLOSED_HOURS, hourly_totals.where(is_closed))

    def result(self) -> DataFrame:
        return union_by_name(self.store.read(CLOSED_HOURS), self.store.read(OPEN_HOURS))


class OrderBursts(StreamJob):
    """Sessionize each SKU's orders into bursts of at least two orders, using a 30-minute inactivity gap.

    Spark's session window would sort all orders of a hot SKU in one task. To avoid that skew, orders are
    pre-aggregated into half-hour buckets, which never span two bursts, and only those buckets are sessionized.
    A late order may merge two bursts. A burst is closed, and never reprocessed, once no order within the
    allowed lateness can extend it.
    """

    pause = timedelta(minutes=30)

    def stream(self) -> DataFrame:
        orders = readable_orders(read_message_stream(self.spark, self.inbox))
        return orders.where(_is_within_allowed_lateness()).select(
            "sku", "timestamp", "quantity", "received_at"
        )

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        batch, _, clock = advance_clock(transaction, batch)
        ts = col("timestamp")
        burst_columns = {
            "first_time": ts,
            "last_time": ts,
            "n_orders": lit(1),
            "net_quantity": col("quantity"),
        }
        partial_bursts = _merge_bursts(
            batch.withColumns(burst_columns), period_index(ts, self.pause)
        )
        partial_bursts = union_by_name(
            partial_bursts, transaction.read(OPEN_BURSTS, like=partial_bursts)
        )

        sku_window = Window.partitionBy("sku").orderBy("first_time")
        session_end = F.max("last_time").over(
            sku_window.rowsBetween(Window.unboundedPreceding, -1)
        ) + lit(self.pause)
        flagged = partial_bursts.withColumn(
            "follows_pause", col("first_time") >= session_end
        )
        bursts = materialize(
            _merge_bursts(flagged, count_if("follows_pause").over(sku_window))
        )

        is_closed = col("last_time") <= timestamp_literal(
            clock - ALLOWED_LATENESS - self.pause
        )
        transaction.replace(OPEN_BURSTS, bursts.where(~is_closed))
        transaction.append(
            CLOSED_BURSTS, bursts.where(is_closed & (col("n_orders") > 1))
        )

    def result(self) -> DataFrame:
        return self.store.read(CLOSED_BURSTS).unionByName(
            self.store.read(OPEN_BURSTS).where(col("n_orders") > 1)
        )


def _merge_bursts(partial_bursts: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate partial bursts by SKU and ``group_key``."""
    aggs = {
        "first_time": F.min,
        "last_time": F.max,
        "n_orders": F.sum,
        "net_quantity": F.sum,
    }
    return aggregate_by(
        partial_bursts.withColumn("group", group_key), ["sku", "group"], aggs
    ).drop("group")
