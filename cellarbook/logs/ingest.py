"""Incrementally load records from log files that may arrive out of order.

Entries inside a file never change, so their records are appended once. Entries at file boundaries can change when a
late-arriving file sorts between two loaded files. The effect is bounded by the nearest *anchors*, the files that
have a tail. The loaded files table stores each file's head and tail, so a load reparses only the anchor-to-anchor
segments that contain a new file, and never reopens a loaded file.

That table and the boundary records are partitioned by file number range. A load reads only the partitions around its files.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, collect_set, lit, struct, when

from cellarbook.logs import entries
from cellarbook.logs.files import FILE_SORT_COLUMNS, normalize_file_texts
from cellarbook.operators.combining import union_by_name
from cellarbook.operators.joins import broadcast_if_small, splittable_join
from cellarbook.operators.series import Series, running_max
from cellarbook.session import materialize_with_metrics
from cellarbook.sources.store import Store, Transaction, partition_label

LOADED_FILES_TABLE = "loaded_files"
INNER_RECORDS_TABLE = "inner_records"
BOUNDARY_RECORDS = "seam_records"
FILE_NUMBERS_PER_RANGE = 10_000


def load_log_files(
    store: Store, files: DataFrame, numbers_per_range: int = FILE_NUMBERS_PER_RANGE
) -> int:
    """Load all new files in a single commit and return how many were loaded.

    ``numbers_per_range`` is fixed by the store's first load. Increase it for logs with sparse file numbers.
    """
    range_size = store.notes.get("numbers_per_range", numbers_per_range)
    texts = normalize_file_texts(files)
    file_partition = _range_partition(col("file_no"), range_size)
    incoming_partitions = texts.agg(collect_set(file_partition)).first()[0]
    loaded_files = store.read(
        LOADED_FILES_TABLE, like=texts, partitions=incoming_partitions
    ).select("file_name")
    new_files = entries.split_files(
        texts.join(broadcast_if_small(loaded_files), "file_name", "left_anti")
    )
    new_boundaries, metrics = materialize_with_metrics(
        entries.select_file_boundaries(new_files),
        ranges=collect_set(file_partition),
        anchored=collect_set(when(col("tail").isNotNull(), file_partition)),
    )
    if not metrics["count"] and LOADED_FILES_TABLE in store.table_names():
        return 0

    anchored_ranges = store.notes.get("anchored_ranges", [])
    surrounding_ranges = _find_surrounding_ranges(
        metrics["ranges"], anchored_ranges, store.partitions(LOADED_FILES_TABLE)
    )
    with store.transaction() as transaction:
        transaction.notes["numbers_per_range"] = range_size
        transaction.notes["anchored_ranges"] = sorted(
            {*anchored_ranges, *map(int, metrics["anchored"])}
        )
        transaction.append(LOADED_FILES_TABLE, new_boundaries, file_partition)
        transaction.append(
            INNER_RECORDS_TABLE,
            _parse_records(entries.extract_inner_entries(new_files)),
        )
        _rebuild_boundary_records(
            transaction,
            store.read(
                LOADED_FILES_TABLE, like=new_boundaries, partitions=surrounding_ranges
            ),
            new_boundaries,
            range_size,
        )
    return metrics["count"]


def read_stored_records(store: Store) -> DataFrame:
    """Return all records loaded so far, each with the file in which its entry starts."""
    return store.read(INNER_RECORDS_TABLE).unionByName(
        store.read(BOUNDARY_RECORDS).drop("anchor")
    )


def _rebuild_boundary_records(
    transaction: Transaction,
    existing_boundaries: DataFrame,
    new_boundaries: DataFrame,
    range_size: int,
) -> None:
    """Replace the boundary records of segments that contain a new file. Each record stores its preceding anchor."""
    is_new = col("is_new").isNotNull()
    anchor_key = when(~is_new & col("tail").isNotNull(), struct(*FILE_SORT_COLUMNS))
    files = (
        Series.of(
            union_by_name(
                existing_boundaries, new_boundaries.withColumn("is_new", lit(True))
            ),
            [],
            FILE_SORT_COLUMNS,
        )
        .running(
            head_anchor=running_max(anchor_key, exclusive=True),
            tail_anchor=running_max(anchor_key),
        )
        .rows
    )
    anchor_partition = _range_partition(col("anchor.file_no"), range_size)
    affected_anchors, metrics = materialize_with_metrics(
        files.where(is_new).select(col("head_anchor").alias("anchor")).distinct(),
        ranges=collect_set(anchor_partition),
    )
    for side in ("head", "tail"):
        affected_flags = affected_anchors.select(
            col("anchor").alias(f"{side}_anchor"), lit(True).alias(f"{side}_touched")
        )
        files = splittable_join(files, affected_flags, [f"{side}_anchor"], "left")
    affected_boundaries = files.where(
        col("head_touched") | col("tail_touched")
    ).withColumns(
        {
            "head": when(col("head_touched"), col("head")).otherwise(""),
            "tail": when(col("tail_touched"), col("tail")),
        }
    )
    rebuilt_records = _parse_records(
        entries.assemble_boundary_entries(
            entries.build_boundary_fragments(
                entries.select_file_boundaries(affected_boundaries)
            ),
            "anchor",
        ),
        "anchor",
    )
    existing_records = transaction.read(
        BOUNDARY_RECORDS, like=rebuilt_records, partitions=metrics["ranges"]
    )
    unaffected_records = splittable_join(
        existing_records, affected_anchors, ["anchor"], "left_anti"
    )
    transaction.replace_partitions(
        BOUNDARY_RECORDS,
        union_by_name(unaffected_records, rebuilt_records),
        anchor_partition,
        metrics["ranges"],
    )


def _find_surrounding_ranges(
    changed_ranges: list[str], anchored_ranges: list[int], stored_ranges: list[str]
) -> set[str]:
    """Return the stored ranges around each changed range, through the nearest anchored range on either side."""
    range_ids = sorted(map(int, stored_ranges))
    surrounding_ranges = set()
    for range_id in map(int, changed_ranges):
        left = bisect_left(anchored_ranges, range_id)
        right = bisect_right(anchored_ranges, range_id)
        start = bisect_left(range_ids, anchored_ranges[left - 1]) if left else 0
        end = (
            bisect_right(range_ids, anchored_ranges[right])
            if right < len(anchored_ranges)
            else len(range_ids)
        )
        surrounding_ranges.update(map(str, range_ids[start:end]))
    return surrounding_ranges


def _range_partition(file_no: Column, range_size: int) -> Column:
    return partition_label(call_function("div", file_no, lit(range_size)))


def _parse_records(raw_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    return entries.records(
        entries.clean_entries(raw_df), *passthrough_columns, "file_name"
    )
