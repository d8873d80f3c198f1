"""Helpers for processing text in Python on executors, in blocks sized independently of the session config."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence, Sized
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import from_arrow_type

BLOCK_BYTES = 2**20
MAX_CACHE_BYTES = 64 * 2**20
# Approximate fixed Python memory overhead per row or dictionary entry.
_CACHE_ENTRY_BYTES = 160

# Takes a block of UTF-8 encoded texts and returns one sequence of values per output column.
BlockFunction = Callable[[list[bytes]], Sequence[Any]]


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def with_text_derived_columns(
    documents: DataFrame,
    columns: Mapping[str, pa.DataType],
    make_block_fn: Callable[[], BlockFunction],
) -> DataFrame:
    """Add or replace ``columns`` computed from each row's text, without a shuffle.

    Each task calls ``make_block_fn`` once, then applies the returned function to each block of texts.
    """
    result_type = pa.struct(columns)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block_fn = make_block_fn()
        for texts in batches:
            for block in split_into_blocks(pc.binary_length(texts)):
                values = block_fn(texts[block].to_pylist())
                arrays = [
                    pa.array(column, dtype)
                    for column, dtype in zip(values, columns.values(), strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(result_type))

    result = arrow_udf(process_batches, from_arrow_type(result_type))(text_bytes())
    return documents.withColumns({name: result[name] for name in columns})


def split_into_blocks(sizes: pa.Array, max_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split rows of the given sizes into contiguous blocks, each exceeding ``max_bytes`` by at most one row."""
    ends = np.cumsum(
        sizes.fill_null(0).to_numpy().astype(np.int64) + _CACHE_ENTRY_BYTES
    )
    starts = np.flatnonzero(np.diff(ends // max_bytes, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(sizes)])]


def compute_offsets(items: Sequence[Sized]) -> np.ndarray:
    """Return each item's start offset in the concatenation of ``items``, followed by the total length."""
    return np.cumsum([0, *map(len, items)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def map_characters(text: str, fn: Callable[[str], int], dtype: type) -> np.ndarray:
    """Map ``fn`` over the characters of ``text``, calling it once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), dtype)
    lookup_table[distinct_code_points] = [
        fn(chr(code_point)) for code_point in distinct_code_points
    ]
    return lookup_table.take(code_points)


class BoundedCache(dict):
    """A memoization cache for ``compute`` that is cleared when its estimated size exceeds ``max_bytes``."""

    def __init__(self, compute: Callable[[Any], Any], max_bytes: int = MAX_CACHE_BYTES):
        super().__init__()
        self._compute = compute
        self._limit = max_bytes
        self._used = 0

    def __missing__(self, key: Sized) -> Any:
        if self._used > self._limit:
            self.clear()
            self._used = 0
        self._used += _CACHE_ENTRY_BYTES + len(key)
        value = self[key] = self._compute(key)
        return value
