"""Replicate rows according to a count column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from cellarbook.session import get_shuffle_partitions

# Maximum number of copies of a row that a task generates without repartitioning first.
MAX_COPIES_WITHOUT_SHUFFLE = 8
COPIES_PER_CHUNK = 1_000


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column."""
    return repeat_rows_with_index(df, count_col, chunk).drop(count_col)


def repeat_rows_with_index(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, replacing the count with a zero-based index.

    Rows with high counts are first split into chunks and repartitioned. This avoids skew from a single such row
    or from many in one partition. ``df`` is read twice, so materialize it if it is expensive to compute.
    """
    n_copies = col(count_col)
    start = col("_start")
    max_local_copies = min(MAX_COPIES_WITHOUT_SHUFFLE, chunk)
    # Set the partition count explicitly, or adaptive execution would coalesce the still tiny partitions.
    chunks = (
        df.where(n_copies > max_local_copies)
        .withColumn(
            "_start", explode(sequence(lit(0).cast("long"), n_copies - 1, lit(chunk)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    low_count_df = df.where(n_copies.between(1, max_local_copies)).withColumn(
        "_start", lit(0).cast("long")
    )
    indexes = sequence(start, least(start + chunk, n_copies) - 1)
    return (
        low_count_df.unionByName(chunks)
        .withColumn(count_col, explode(indexes))
        .drop("_start")
    )
