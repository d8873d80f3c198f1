"""Streaming jobs that deduplicate and monitor the live message feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, when

from cellarbook.functions.times import (
    hour_start,
    timestamp_literal,
    month_label,
    quarter_label,
    seconds_between,
)
from cellarbook.gateway.traces import milestone_time_aggs
from cellarbook.logs.entries import RECORD_COLUMNS
from cellarbook.operators.combining import aggregate_by, union_by_name
from cellarbook.operators.joins import prune_history, splittable_join
from cellarbook.session import materialize, materialize_with_metrics
from cellarbook.sources.store import Transaction, partition_label
from cellarbook.streaming.feeds import read_message_stream
from cellarbook.streaming.job import StreamJob, advance_clock
from cellarbook.trades.ledger import append_trace_history
from cellarbook.trades.orders import is_trade_candidate

MESSAGES = "distinct_messages"
TRACE_TIMES = "trace_times"
PENDING_TRACES = "waiting_traces"
ALERTS = "overdue_alerts"
FEED_LAG = "hourly_feed_lag"


class DistinctMessages(StreamJob):
    """Deduplicate messages, keeping the first arrival time no matter how late a duplicate arrives.

    No watermark can bound that delay, so the output table serves as the deduplication state. Duplicates share
    the same event time, so each batch is compared only with the month partitions its messages fall into.
    """

    def stream(self) -> DataFrame:
        return read_message_stream(self.spark, self.inbox)

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        month = month_label(col("timestamp"))
        deduplicated, metrics = materialize_with_metrics(
            batch.groupBy(*RECORD_COLUMNS).agg(
                F.min("received_at").alias("first_received")
            ),
            months=collect_set(partition_label(month)),
        )
        existing = transaction.read(
            MESSAGES, like=deduplicated, partitions=metrics["months"]
        )
        existing = prune_history(
            existing, deduplicated, metrics["count"], RECORD_COLUMNS
        )
        transaction.append(
            MESSAGES,
            splittable_join(deduplicated, existing, RECORD_COLUMNS, "left_anti"),
            month,
        )

    def result(self) -> DataFrame:
        return self.store.read(MESSAGES)


class OverdueOrders(StreamJob):
    """Alert on traces that are not confirmed by their deadline, and record late confirmations.

    A confirmation may arrive any time before or after its order, so all trace timestamps are kept in a history
    table, where each batch looks up only its own traces. Traces that are not yet due are kept in a pending
    table. Input must be ordered by ``received_at``, which drives the stream clock.
    """

    patience = timedelta(minutes=15)

    def stream(self) -> DataFrame:
        return read_message_stream(self.spark, self.inbox).select(
            "trace_id", "message_type", "received_at"
        )

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        # Messages that are not trade candidates are grouped under a null trace ID and only advance the clock.
        by_trace = batch.groupBy(
            when(is_trade_candidate(), col("trace_id")).alias("trace_id")
        )
        arrivals = by_trace.agg(
            *milestone_time_aggs("received_at"),
            F.max("received_at").alias("received_at"),
        )
        arrivals, _, clock = advance_clock(transaction, arrivals)
        new, existing = append_trace_history(
            transaction,
            TRACE_TIMES,
            arrivals.dropna(subset="trace_id").drop("received_at"),
        )

        deadline = col("deadline")
        updates = union_by_name(new, existing).select(
            "trace_id",
            "opened_at",
            (col("opened_at") + lit(self.patience)).alias("deadline"),
            "confirmed_at",
        )
        min_aggs = dict.fromkeys(("opened_at", "deadline", "confirmed_at"), F.min)
        traces = aggregate_by(
            union_by_name(updates, transaction.read(PENDING_TRACES, like=updates)),
            ["trace_id"],
            min_aggs,
        )
        unconfirmed = materialize(
            traces.where(
                col("confirmed_at").isNull() | (col("confirmed_at") > deadline)
            )
        )

        is_overdue = deadline < timestamp_literal(clock)
        transaction.replace(PENDING_TRACES, unconfirmed.where(~is_overdue))
        quarter = quarter_label(col("opened_at"))
        transaction.merge_in_place(
            ALERTS, unconfirmed.where(is_overdue), ["trace_id"], min_aggs, quarter
        )

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)


class FeedLag(StreamJob):
    """Report the lag between gateway event time and arrival time, by arrival hour and message type.

    This reveals backlogs and how much lateness the other jobs must allow. Each batch is upserted into the hourly
    aggregates, so the latest hour is always available and every message is counted regardless of file order.
    """

    delayed_after = timedelta(minutes=5)

    def stream(self) -> DataFrame:
        return read_message_stream(self.spark, self.inbox).select(
            "timestamp", "message_type", "received_at"
        )

    def update(self, transaction: Transaction, batch: DataFrame) -> None:
        lag_seconds = seconds_between(col("timestamp"), col("received_at"))
        hourly_stats = batch.groupBy(
            hour_start(col("received_at")).alias("hour_start"), "message_type"
        ).agg(
            count("*").alias("n_messages"),
            count_if(col("timestamp").isNull()).alias("n_undated"),
            count_if(lag_seconds > self.delayed_after.total_seconds()).alias(
                "n_delayed"
            ),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
        aggs = {
            "n_messages": F.sum,
            "n_undated": F.sum,
            "n_delayed": F.sum,
            "max_lag_seconds": F.max,
        }
        quarter = quarter_label(col("hour_start"))
        transaction.merge_in_place(
            FEED_LAG, hourly_stats, ["hour_start", "message_type"], aggs, quarter
        )

    def result(self) -> DataFrame:
        return self.store.read(FEED_LAG)
