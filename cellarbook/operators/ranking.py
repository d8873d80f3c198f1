"""Ranking operators that avoid sorting a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
)

from cellarbook.operators.series import RunningAggregate, Series, running_sum


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int = 1,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``rank``.

    Spark applies a small limit within every input partition before the shuffle, so a hot key shuffles
    few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank, row_number).where(col(rank) <= limit)


def top_n_rows(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order``, with a leading ``rank`` column."""
    entry = struct(struct(*order).alias("place"), struct(*df.columns).alias("row"))
    top_rows = (
        df.orderBy(*order)
        .limit(limit)
        .agg(sort_array(collect_list(entry)).alias("leaders"))
    )
    return top_rows.select(posexplode("leaders.row")).select(
        (col("pos") + 1).cast("long").alias("rank"), "col.*"
    )


def rank_all(
    df: DataFrame, order: Sequence[Column], **aggregates: RunningAggregate
) -> DataFrame:
    """Add a leading ``rank`` column that numbers all rows from 1 in ascending ``order``, which must have no ties.

    Additional running ``aggregates`` over the same order are computed at no extra cost.
    """
    sort_keys = {f"_place_{index}": column for index, column in enumerate(order)}
    series = Series.of(df.withColumns(sort_keys), [], list(sort_keys))
    return series.running(rank=running_sum(lit(1)), **aggregates).rows.select(
        "rank", *df.columns, *aggregates
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact median of ``value_col`` per group from running counts, skipping nulls and all-null groups."""
    count = col("count")
    running_counts = Series.of(
        df.dropna(subset=value_col).groupBy(*keys, value_col).count(), keys, [value_col]
    ).running(up_to=running_sum(count), from_here=running_sum(count, backward=True))
    is_middle = F.abs(col("up_to") - col("from_here")) <= count
    return (
        running_counts.rows.where(is_middle)
        .groupBy(*keys)
        .agg(avg(value_col).alias(value_col))
    )
