"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from cellarbook.operators.nested import column_named
from cellarbook.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Maximum number of key hashes to broadcast. Each takes eight bytes, regardless of key length.
MAX_BROADCAST_KEYS = 1_000_000
# Maximum size of a broadcast table, measured as JSON.
MAX_BROADCAST_BYTES = 64 * 2**20
# Rows per side of a tile. A key that produces more pairs than one tile holds is split into tiles.
TILE_ROWS = 256


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` in a way that lets adaptive execution split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and no later step
    relies on the join's partitioning. A plain join next to an aggregate on the same key fails both
    conditions. Null-safe equality gives the join its own shuffles, which satisfies them. It also
    makes null keys match each other, so filter them out of one side if they must not match.

    No broadcast is forced. Spark chooses one when a side is under its size threshold.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Inner join on a non-null ``key`` that may be skewed on both sides.

    Adaptive execution only sees a join's input sizes, so it leaves a hot key's m * n pairs to one task. ``key_counts``
    has ``n_left`` and ``n_right`` for each key; estimates are enough. Hot keys are salted into a grid of tiles. A left
    row is replicated across one grid row and a right row across one grid column, so each pair matches exactly once.
    """
    n_pairs = col("n_left").cast("double") * col("n_right")
    hot_keys, metrics = materialize_with_metrics(
        key_counts.where(n_pairs > TILE_ROWS**2)
    )
    if not metrics["count"]:
        return splittable_join(left, right, [key])
    grid_sizes = broadcast_if_small(
        hot_keys.select(
            key,
            *(
                ceil(col(f"n_{side}") / TILE_ROWS).alias(f"_{side}")
                for side in ("left", "right")
            ),
        )
    )

    def exclude_hot_keys(df: DataFrame) -> DataFrame:
        return splittable_join(df, grid_sizes, [key], "left_anti")

    def salt_hot_keys(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        # Duplicate rows must be spread out too. Materializing keeps their salts stable across task retries.
        salt = monotonically_increasing_id() % col(salt_col)
        salted = materialize(
            splittable_join(df, grid_sizes, [key]).withColumn(salt_col, salt)
        )
        replicated = salted.withColumn(
            other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
        )
        return replicated.repartition(
            get_shuffle_partitions(df.sparkSession), key, "_left", "_right"
        )

    pairs = salt_hot_keys(left, "_left", "_right").join(
        salt_hot_keys(right, "_right", "_left").hint("merge"), [key, "_left", "_right"]
    )
    return splittable_join(
        exclude_hot_keys(left), exclude_hot_keys(right), [key]
    ).unionByName(pairs.drop("_left", "_right"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and hint a broadcast if it is small enough, otherwise a sort-merge join.

    Spark cannot tell at planning time that the result of an aggregate is small. By the time adaptive execution
    detects it, the large side has already been shuffled.
    """
    row = struct(*map(column_named, df.columns))
    df, metrics = materialize_with_metrics(df, size=F.sum(octet_length(to_json(row))))
    return (
        broadcast(df)
        if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        else df.hint("merge")
    )


def prune_history(
    history: DataFrame, batch: DataFrame, batch_size: int, keys: Sequence[str]
) -> DataFrame:
    """Drop rows of a large table that cannot match a small batch, before they are shuffled.

    The result contains at least the rows whose keys appear in ``batch``. If ``batch_size`` exceeds the
    broadcast limit, the table is returned unfiltered.
    """
    if batch_size > MAX_BROADCAST_KEYS:
        return history
    key_hashes = batch.select(xxhash64(*keys).alias("_wanted"))
    return history.join(
        broadcast(key_hashes), xxhash64(*keys) == col("_wanted"), "left_semi"
    )
