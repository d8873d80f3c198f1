"""Sharded tables for large numbers of small records, such as n-gram counts.

Storing each n-gram as a Spark row takes several times the size of the source text. Instead, each task sorts its
records by shard and emits one compressed *record block* (or parcel) per shard: a row of ``shard``, ``kind`` and
``records``. Spark shuffles and stores these rows, and the task that reads a shard deserializes them into arrays.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from cellarbook.llm.batches import find_run_starts
from cellarbook.session import create_scratch_folder, temporary_defaults
from cellarbook.sources.location import Location

RECORD_BLOCK_SCHEMA = "shard int, kind int, records binary"

_RECORD_BLOCK_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "kind": pa.int32(), "records": pa.binary()}
)

# The record blocks of one task, as (kind, serialized records) pairs.
RecordBlocks = Iterator[tuple[int, bytes]]
Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class RecordLayout:
    """A record type. Shards are read in ascending ``kind`` order, so the lower kind is the build side of a join."""

    kind: int
    dtype: np.dtype

    def table(self, *columns: np.ndarray | int) -> np.ndarray:
        """Build a structured array from columns. Any column except the first may be a scalar."""
        records = np.empty(len(columns[0]), self.dtype)
        for name, column in zip(self.dtype.names, columns, strict=True):
            records[name] = column
        return records

    def send(
        self, records: np.ndarray, keys: np.ndarray, shards: int, first_shard: int = 0
    ) -> pa.RecordBatch:
        """Partition records by 64-bit key into one block per shard. Deterministic across task retries."""
        order = keys.argsort()
        shard_ids = first_shard + get_shard_ids(keys[order], shards)
        starts = find_run_starts(shard_ids)
        packed = [
            self.pack(records.take(indices)) for indices in np.split(order, starts)[1:]
        ]
        return pa.record_batch(
            [shard_ids[starts].tolist(), [self.kind] * len(packed), packed],
            schema=_RECORD_BLOCK_ARROW_SCHEMA,
        )

    def keep(self, records: np.ndarray) -> pa.RecordBatch:
        """Pack records that will not be shuffled into a single block."""
        return pa.record_batch(
            [[0], [self.kind], [self.pack(records)]], schema=_RECORD_BLOCK_ARROW_SCHEMA
        )

    def pack(self, records: np.ndarray) -> bytes:
        """Serialize records in columnar order and compress them.

        Word hashes compress well because they repeat. Scalar columns are byte-shuffled to group similar bytes.
        """
        columns = []
        for name in self.dtype.names:
            column = np.ascontiguousarray(records[name])
            columns.append(
                column
                if column.ndim > 1
                else column.view(np.uint8).reshape(-1, column.itemsize)
            )
        return zstandard.compress(b"".join(column.T.tobytes() for column in columns))

    def unpack(self, packed: bytes) -> np.ndarray:
        data = np.frombuffer(zstandard.decompress(packed), np.uint8)
        num_records = len(data) // self.dtype.itemsize
        records = np.empty(num_records, self.dtype)
        for name, (field, offset) in self.dtype.fields.items():
            column = data[
                offset * num_records : (offset + field.itemsize) * num_records
            ]
            if field.shape:
                records[name] = (
                    column.view(field.base).reshape(*field.shape, num_records).T
                )
            else:
                records[name] = (
                    column.reshape(field.itemsize, num_records)
                    .T.copy()
                    .view(field)[:, 0]
                )
        return records

    def gathered(
        self, blocks: RecordBlocks, min_records: float = math.inf
    ) -> np.ndarray:
        """Unpack and concatenate blocks until at least ``min_records`` are read or the iterator is exhausted."""
        chunks, num_records = [np.empty(0, self.dtype)], 0
        while num_records < min_records and (block := next(blocks, None)):
            chunks.append(self.unpack(block[1]))
            num_records += len(chunks[-1])
        return np.concatenate(chunks)


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition 64-bit keys into equal-width shards, so sorting by key also sorts by shard."""
    return (keys >> 32) * shards >> 32


def map_record_blocks(
    df: DataFrame,
    func: Callable[[RecordBlocks], Batches],
    schema: str = RECORD_BLOCK_SCHEMA,
) -> DataFrame:
    """Apply ``func`` to the record blocks of each partition, without a shuffle."""

    def map_partition(batches: Batches) -> Batches:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["kind"].to_pylist(), batch["records"])
        )
        return func((kind, packed.as_py()) for kind, packed in pairs)

    return df.mapInArrow(map_partition, schema)


def repartition_by_shard(shards: int, *dfs: DataFrame) -> DataFrame:
    """Union the inputs and put each of ``shards`` consecutive shards in its own partition, sorted by ``kind``."""
    return (
        reduce(DataFrame.union, dfs)
        .repartitionById(shards, "shard")
        .sortWithinPartitions("kind")
    )


def sum_by_key(records: np.ndarray, keys: np.ndarray, *sum_fields: str) -> np.ndarray:
    """Group records by key and sum ``sum_fields``. Return one record per key, sorted by key."""
    order = keys.argsort()
    starts = find_run_starts(keys[order])
    aggregated = records.take(order[starts])
    for name in sum_fields:
        aggregated[name] = np.add.reduceat(records[name][order], starts)
    return aggregated


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` present in ``sorted_keys``, and their indices in ``sorted_keys``."""
    indices = np.searchsorted(sorted_keys, keys)
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == keys[found]
    return found, indices[found]


def saved(df: DataFrame, folder: str) -> DataFrame:
    """Write record blocks to a new folder on shared storage, so they survive executor loss, and read them back."""
    # Blocks are large and already compressed, so skip compression and check the Parquet page size after every row.
    options = {
        "parquet.enable.dictionary": "false",
        "parquet.page.size.row.check.min": "1",
    }
    df.write.options(**options).parquet(folder, compression="none")
    return df.sparkSession.read.schema(RECORD_BLOCK_SCHEMA).parquet(folder)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary shared folder. Within the context, each job's shuffle files are deleted as soon as it ends."""
    folder = Location(spark, create_scratch_folder(spark, "parcels"))
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    }
    with temporary_defaults(spark, settings):
        yield folder.uri
    folder.discard()
