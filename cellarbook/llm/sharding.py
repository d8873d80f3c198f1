"""Split a corpus into shards of nearly equal byte size using sample-based range partitioning.

Documents are sorted by text hash and then id hash, which randomises the corpus order and keeps identical texts
adjacent. Quantiles of a size-weighted sample split that order into many more ranges than there are shards. Exact
range sizes are then computed, and oversized ranges are resampled and split again. Consecutive ranges form the
shards, and rows are numbered per range, so no task processes a whole shard or a whole group of duplicates.

The sizes of the sample and the range list are bounded by the number of ranges, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    concat,
    count,
    lit,
    lpad,
    octet_length,
    row_number,
    xxhash64,
)

from cellarbook.llm.batches import find_run_starts, text_bytes
from cellarbook.llm.selection import unpack_row, pack_row
from cellarbook.session import materialize_with_metrics

RANGES_PER_SHARD = 100
# Extra ranges are added to keep each near this row count, up to MAX_RANGES_FOR_ROWS.
ROWS_PER_RANGE = 1_000_000
MAX_RANGES_FOR_ROWS = 2**15
SAMPLES_PER_RANGE = 20
# Identical texts stay in one shard unless their combined size exceeds this fraction of a shard.
MAX_GROUP_FRACTION = 0.1

_KEY_DIGITS = 16
_SORT_KEY_DTYPE = f"S{2 * _KEY_DIGITS + 1}"
# Sorts after every hexadecimal digit.
_UPPER_BOUND_SUFFIX = "G"


def assign_shards(
    documents: DataFrame,
    shards: int,
    carry: Sequence[str] = ("*",),
    max_group_fraction: float = MAX_GROUP_FRACTION,
) -> DataFrame:
    """Add ``size`` (the text's UTF-8 byte length plus 1), ``shard`` and ``slot`` (the 0-based index in the shard).

    A shard's size differs from the mean by at most 2%, or by the largest document or unsplit group of identical texts
    if that is larger. Shards may therefore be empty if documents are very few or very long. Null and empty texts have
    size 1. Duplicate rows and rows with null ids each get their own slot. The result is independent of input order
    and partitioning.

    The ``carry`` columns pass through, unless replaced by these three. Omit ``text`` to avoid shuffling it.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    sort_key = concat(
        *(
            lpad(F.hex(xxhash64(col)), _KEY_DIGITS, "0")
            for col in (text_bytes(), "doc_id")
        )
    )
    size = octet_length(text_bytes()).cast("long") + 1
    rows = pack_row(documents, sort_key.alias("point"), size.alias("size"), carry=carry)
    ranges = _compute_balanced_ranges(rows, shards)

    assignments = rows.sparkSession.createDataFrame(
        pa.table(
            _assign_ranges_to_shards(ranges, shards, max_group_fraction),
            names=["range", "shard", "first_slot"],
        )
    )
    slot = (
        F.col("first_slot")
        + row_number().over(Window.partitionBy("range").orderBy("point"))
        - 1
    )
    sharded = (
        rows.withColumn(
            "range", _range_index([key_range["low"] for key_range in ranges[1:]])
        )
        .join(broadcast(assignments), "range", "left")
        .withColumns({"shard": F.col("shard").cast("int"), "slot": slot})
    )
    return unpack_row(sharded, "size", "shard", "slot")


def write_shards(documents: DataFrame, shards: int, path: str) -> None:
    """Write Parquet to the new directory ``path``, partitioned by ``shard``, with files and rows in ``slot`` order."""
    assign_shards(documents, shards).orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_balanced_ranges(rows: DataFrame, shards: int) -> list[Row]:
    """Return the non-empty ranges in order. Only a range with a single sort key may exceed twice the target size."""
    key_stats, metrics = materialize_with_metrics(
        rows.groupBy("point").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        ),
        total=F.sum("size"),
    )
    num_ranges = max(
        shards * RANGES_PER_SHARD,
        min(metrics["count"] // ROWS_PER_RANGE, MAX_RANGES_FOR_ROWS),
    )
    target_size = (metrics["total"] or 0) / num_ranges
    boundaries = []
    totals = F.sum("size").alias("size"), F.sum("rows").alias("rows")
    while True:
        bucketed = key_stats.withColumn("range", _range_index(boundaries))
        range_stats = bucketed.groupBy("range").agg(
            *totals, F.min("point").alias("low"), F.max("point").alias("high")
        )
        ranges = sorted(range_stats.collect())
        oversized = {
            row["range"]: row
            for row in ranges
            if row["size"] > 2 * target_size and row["low"] < row["high"]
        }
        if not oversized:
            return ranges
        boundaries = sorted(
            {
                *boundaries,
                *_sample_range_boundaries(
                    bucketed, oversized, target_size, seed=len(boundaries)
                ),
            }
        )


def _sample_range_boundaries(
    bucketed: DataFrame, oversized: dict[int, Row], target_size: float, seed: int
) -> list[str]:
    """Return boundaries just before and after size-weighted quantiles, isolating each skewed text in its own range.

    A range is split by id only if it contains a single distinct text.
    """
    stride = target_size / SAMPLES_PER_RANGE
    uniform_draw = xxhash64("point", lit(seed)) / 2.0**64 + 0.5
    sample = (
        bucketed.where(uniform_draw * stride < F.col("size")).toArrow().sort_by("point")
    )
    sort_keys = sample["point"].to_pylist()
    range_ids = sample["range"].to_numpy()
    weights = sample["size"].to_numpy().clip(stride)
    starts = find_run_starts(range_ids)

    quantiles_by_range = {
        range_id: [key_range["low"]] for range_id, key_range in oversized.items()
    }
    for start, end in zip(starts, [*starts[1:], len(sort_keys)]):
        if range_ids[start] in oversized:
            cum_weights = weights[start:end].cumsum()
            parts = math.ceil(oversized[range_ids[start]]["size"] / target_size)
            quantiles = np.searchsorted(
                cum_weights, cum_weights[-1] * np.arange(1, parts) / parts
            )
            quantiles_by_range[range_ids[start]] = [
                sort_keys[start + index] for index in quantiles
            ]

    boundaries = []
    for range_id, quantiles in quantiles_by_range.items():
        is_single_text = (
            oversized[range_id]["low"][:_KEY_DIGITS]
            == oversized[range_id]["high"][:_KEY_DIGITS]
        )
        split_keys = (
            quantiles
            if is_single_text
            else [sort_key[:_KEY_DIGITS] for sort_key in quantiles]
        )
        boundaries += [*split_keys, *(key + _UPPER_BOUND_SUFFIX for key in split_keys)]
    return boundaries


def _range_index(boundaries: Sequence[str]) -> Column:
    """Return each row's range index: the number of sorted ``boundaries`` less than or equal to its ``point``."""
    boundary_array = np.array(boundaries, _SORT_KEY_DTYPE)

    def search_boundaries(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundary_array,
                np.array(sort_keys.to_pylist(), _SORT_KEY_DTYPE),
                side="right",
            )
        )

    return (
        arrow_udf(search_boundaries, "long")("point")
        if boundaries
        else lit(0).cast("long")
    )


def _assign_ranges_to_shards(
    ranges: list[Row], shards: int, max_group_fraction: float
) -> list[np.ndarray]:
    """Return each range's index, shard and first slot. Ranges and unsplit groups are assigned by byte midpoint."""
    total_size = sum(key_range["size"] for key_range in ranges)
    chunks = []
    for _, same_text_ranges in groupby(
        ranges, key=lambda key_range: key_range["low"][:_KEY_DIGITS]
    ):
        group = list(same_text_ranges)
        is_small_group = (
            sum(key_range["size"] for key_range in group)
            <= max_group_fraction * total_size / shards
        )
        chunks += [group] if is_small_group else [[key_range] for key_range in group]

    assignments = []
    byte_offset = 0
    shard_row_counts = [0] * shards
    for chunk in chunks:
        size = sum(key_range["size"] for key_range in chunk)
        shard = (2 * byte_offset + size) * shards // (2 * total_size)
        byte_offset += size
        for key_range in chunk:
            assignments.append((len(assignments), shard, shard_row_counts[shard]))
            shard_row_counts[shard] += key_range["rows"]
    return list(np.array(assignments, np.int64).reshape(-1, 3).T)
