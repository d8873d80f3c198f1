"""Trace metrics: lifecycle status, confirmation latency, backlog and gaps in gateway traffic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, least, lit, struct, when

from cellarbook.functions.times import to_day, period_index, seconds_between, week_start
from cellarbook.operators.series import Series, running_max, running_sum
from cellarbook.trades.orders import has_message_type, is_trade_candidate

# Name of the count column for each message type.
COUNT_COLUMNS_BY_TYPE = {
    "ORDER": "n_orders",
    "RESULT": "n_results",
    "TRANSACTION": "n_transactions",
    "RESPONSE": "n_responses",
}
LATENCY_PERCENTILES = (50, 95, 99)


def summarize_lifecycles(messages: DataFrame) -> DataFrame:
    """Return one row per trace with message counts by type, time range, latest result and ``status``."""
    traces = (
        messages.where(col("trace_id").isNotNull())
        .groupBy("trace_id")
        .agg(
            *(
                count_if(has_message_type(message_type)).alias(name)
                for message_type, name in COUNT_COLUMNS_BY_TYPE.items()
            ),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.max(when(has_message_type("RESULT"), struct("timestamp", "details")))[
                "details"
            ].alias("last_result"),
        )
    )
    has_order = col("n_orders") > 0
    has_transaction = col("n_transactions") > 0
    status = (
        when(has_order & has_transaction, "confirmed")
        .when(has_order, "unconfirmed")
        .when(has_transaction, "orphan")
    )
    return traces.withColumn("status", status.otherwise("other"))


def milestone_time_aggs(time_col: str) -> list[Column]:
    """Build aggregates for the earliest order (``opened_at``) and confirmation (``confirmed_at``) by ``time_col``."""
    return [
        F.min(when(has_message_type("ORDER"), col(time_col))).alias("opened_at"),
        F.min(when(has_message_type("TRANSACTION"), col(time_col))).alias(
            "confirmed_at"
        ),
    ]


def get_trace_milestones(messages: DataFrame) -> DataFrame:
    """Compute :func:`milestone_time_aggs` for each trace using log timestamps."""
    return (
        messages.where(is_trade_candidate())
        .groupBy("trace_id")
        .agg(*milestone_time_aggs("timestamp"))
    )


def compute_weekly_latency(messages: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of order-to-confirmation latency in seconds, by order week.

    Percentiles come from cumulative counts over each week's histogram, which avoids collecting a week in one task.
    """
    seconds, count = col("seconds"), col("count")
    histogram = (
        get_trace_milestones(messages)
        .dropna()
        .groupBy(
            week_start(col("opened_at")).alias("week_start"),
            seconds_between(col("opened_at"), col("confirmed_at")).alias("seconds"),
        )
        .count()
    )
    cumulative_counts = Series.of(histogram, ["week_start"], ["seconds"]).running(
        up_to=running_sum(count), from_here=running_sum(count, backward=True)
    )
    total = col("up_to") + col("from_here") - count
    return cumulative_counts.rows.groupBy("week_start").agg(
        F.sum(count).alias("n_traces"),
        F.sum(when(seconds < 0, count).otherwise(0)).alias("n_negative"),
        *(
            F.min(when(col("up_to") * 100 >= total * p, seconds)).alias(f"p{p}_seconds")
            for p in LATENCY_PERCENTILES
        ),
        F.max(seconds).alias("max_seconds"),
    )


def compute_daily_backlog(
    messages: DataFrame, timeout: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute the daily peak of concurrently open traces. A trace closes when confirmed or after ``timeout``."""
    opened_at = col("opened_at")
    closed_at = least("confirmed_at", opened_at + lit(timeout))
    events = [
        struct(time.alias("time"), lit(delta).alias("step"))
        for time, delta in [(opened_at, 1), (closed_at, -1)]
    ]
    backlog_changes = (
        get_trace_milestones(messages)
        .where(closed_at > opened_at)
        .select(inline(array(*events)))
        .groupBy("time")
        .agg(count_if(col("step") > 0).alias("n_opened"), F.sum("step").alias("change"))
    )
    return (
        Series.of(backlog_changes, [], ["time"])
        .running(n_open=running_sum("change"))
        .rows.where(col("n_opened") > 0)
        .groupBy(to_day(col("time")).alias("day"))
        .agg(
            F.sum("n_opened").alias("n_opened"),
            F.max("n_open").alias("peak_open"),
            F.min(struct(-col("n_open"), "time"))["time"].alias("peak_time"),
        )
    )


def find_message_gaps(
    messages: DataFrame, threshold: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find gaps longer than ``threshold`` between consecutive message timestamps.

    Such a gap cannot fit inside a time bucket of width ``threshold``, so each bucket is reduced to its first
    and last timestamp before the shuffle.
    """
    time = col("timestamp")
    buckets = (
        messages.where(time.isNotNull())
        .groupBy(period_index(time, threshold).alias("period"))
        .agg(F.min(time).alias("silent_until"), F.max(time).alias("last_time"))
    )
    gaps = (
        Series.of(buckets, [], ["period"])
        .running(silent_from=running_max("last_time", exclusive=True))
        .rows
    )
    seconds = seconds_between(col("silent_from"), col("silent_until"))
    long_gaps = gaps.where(seconds > threshold.total_seconds())
    return long_gaps.select("silent_from", "silent_until", seconds.alias("seconds"))
