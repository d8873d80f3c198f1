"""Sketch-based traffic estimates. Sketch size is bounded regardless of the number of traces or SKUs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from cellarbook.functions.times import to_day, month_label, quarter_label
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.ranking import top_n_rows
from cellarbook.session import materialize
from cellarbook.trades.orders import readable_orders

DAILY_SKETCHES_TABLE = "daily_sketches"
# 2 ** 14 HyperLogLog registers: 16 KB at most, and a standard error under 1%.
_HLL_PRECISION = 14
# With this many counters, a frequent-items sketch's error is under 0.5% of the orders for its infrequent SKUs.
# Those SKUs are evenly distributed across shards, so the error is under 0.01% of all orders.
_NUM_COUNTERS = 750
_NUM_SHARDS = 64


def daily_sketches(messages: DataFrame) -> DataFrame:
    """Return one row per day with the message count and mergeable HLL sketches of trace IDs and ordered SKUs."""
    dated_messages = messages.where(col("timestamp").isNotNull()).withColumn(
        "day", to_day(col("timestamp"))
    )
    sketch_inputs = union_by_name(
        dated_messages.select("day", "trace_id"),
        readable_orders(dated_messages).select("day", "sku"),
    )
    return sketch_inputs.groupBy("day").agg(
        count_if(col("sku").isNull()).alias("n_messages"),
        _hll_sketch("trace_id").alias("traces"),
        _hll_sketch("sku").alias("skus"),
    )


def _hll_sketch(col_name: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(col(col_name).isNotNull(), xxhash64(col_name)), _HLL_PRECISION
    )


def estimate_distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Merge :func:`daily_sketches` into approximate distinct counts per month, per quarter and overall (``all``)."""
    day = col("day")
    return (
        sketches.withColumn(
            "period", explode(array(month_label(day), quarter_label(day), lit("all")))
        )
        .groupBy("period")
        .agg(
            F.sum("n_messages").alias("n_messages"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("traces", "skus")
            ),
        )
    )


def estimate_top_skus(
    messages: DataFrame, k: int = 20, counters: int = _NUM_COUNTERS
) -> DataFrame:
    """Estimate the ``k`` most ordered SKUs and their order counts in a single pass with fixed memory.

    SKUs are hashed into a fixed number of shards so that no single task has to merge all partial sketches.
    """
    shards = materialize(
        readable_orders(messages)
        .groupBy(pmod(xxhash64("sku"), lit(max(_NUM_SHARDS, k))).alias("shard"))
        .agg(
            call_function("approx_top_k", col("sku"), lit(k), lit(counters)).alias(
                "frequent"
            ),
            F.min("sku").alias("any_sku"),
            count("*").alias("n_orders"),
        )
    )
    # A sketch returns no items if no count exceeds its error bound. Fall back to an arbitrary SKU from the shard.
    fallback = array(
        struct(col("any_sku").alias("item"), lit(1).cast("long").alias("count"))
    )
    candidates = shards.select(
        inline(when(size("frequent") > 0, col("frequent")).otherwise(fallback))
    )
    top_skus = top_n_rows(
        candidates.toDF("sku", "approx_orders"), [-col("approx_orders"), col("sku")], k
    )
    return top_skus.withColumn("total_orders", shards.agg(F.sum("n_orders")).scalar())
