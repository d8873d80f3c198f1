"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using Golay-code join keys.

Only ids and 64-bit integers are shuffled. Exact duplicates share a fingerprint and enter the join once. Buckets that
are still skewed are split into tiles of bounded size, and each task emits a spanning forest of its verified edges
instead of all matching pairs. Nothing is capped or sampled, so the groups are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from cellarbook.llm.batches import with_text_derived_columns
from cellarbook.llm.golay import MAX_DISTANCE, GolayHasher
from cellarbook.llm.selection import (
    DOCUMENT_KEY_COLUMNS,
    semi_join_documents,
    text_hash,
    unpack_row,
    anti_join_documents,
    pack_row,
)
from cellarbook.operators.components import connected_components
from cellarbook.operators.joins import broadcast_if_small, splittable_join
from cellarbook.session import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

SHINGLE_WORDS = 4
HASH_SEED = 42
# Larger buckets are split into parts of about this many rows. A tile holds two parts.
BUCKET_ROWS = 4096
# At or above this fingerprint count, the comparisons saved by long keys outweigh their cost. Results are unaffected.
LONG_KEYS_THRESHOLD = 500_000_000

_SHINGLES_PER_BATCH = 2**15


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``, whose bits are those set in over half of the XXH64 hashes of a text's shingles.

    Text is split on ASCII whitespace, and A-Z are lowercased. Every occurrence of a shingle counts. A text with fewer
    than ``shingle_words`` words forms one shingle. Null texts and texts without words get fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> list[list[int]]:
        return [[_compute_fingerprint(text, shingle_words) for text in texts]]

    return with_text_derived_columns(
        documents, {"fingerprint": pa.int64()}, lambda: compute_fingerprints
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Transitively group documents whose fingerprints are within Hamming distance ``max_distance`` (0 to 4).

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``group`` (a representative fingerprint) and ``component_id``
    (the group's smallest id) for every input row, including duplicates. Texts without words form an ordinary group.
    ``component_id`` is null only if all ids in the group are null. Other input columns are ignored.
    """
    hashed = with_fingerprint(documents.select("doc_id", "text"), shingle_words)
    members = materialize(hashed.select("doc_id", text_hash(), "fingerprint"))
    # Each row explodes into dozens of keys, so these partitions must not be coalesced even though they are small.
    min_ids = members.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct, metrics = materialize_with_metrics(
        min_ids.repartition(get_shuffle_partitions(documents.sparkSession))
    )
    components = find_fingerprint_components(
        distinct, max_distance, long_keys=metrics["count"] >= LONG_KEYS_THRESHOLD
    )
    group = coalesce("group", "fingerprint")
    grouped = materialize(
        distinct.join(components, "fingerprint", "left").withColumn("group", group)
    )
    component_ids = grouped.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    labels = splittable_join(grouped.drop("first_id"), component_ids, ["group"], "left")
    return splittable_join(members, labels, ["fingerprint"], "left")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept. Ties are broken by row content, independent of input order.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    key_counts = materialize(groups.groupBy("group", *DOCUMENT_KEY_COLUMNS).count())
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY_COLUMNS)
    min_keys = key_counts.groupBy("group").agg(F.min(sort_key).alias("winner"))
    flagged = splittable_join(key_counts, min_keys, ["group"], "left").withColumn(
        "wins", sort_key == col("winner")
    )
    duplicate_keys = materialize(
        flagged.where(~col("wins") | (col("count") > 1)).select(
            *DOCUMENT_KEY_COLUMNS, "wins"
        )
    )

    tied_rows = pack_row(semi_join_documents(documents, duplicate_keys.where("wins")))
    deduplicated = tied_rows.groupBy("row.doc_id", "row.text").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return anti_join_documents(documents, duplicate_keys).union(
        unpack_row(deduplicated)
    )


def find_fingerprint_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
    long_keys: bool = False,
) -> DataFrame:
    """Label distinct ``fingerprint`` values with their connected component, ``group``, omitting isolated ones."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find fingerprints that differ in 0 to {MAX_DISTANCE} bits"
        )

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles, values in _rebatch_by_tile(batches):
            yield pa.record_batch(
                _find_spanning_edges(tiles, values, max_distance), names=["a", "b"]
            )

    tiled = (
        _tiled(fingerprints, GolayHasher(long_keys), bucket_rows)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    components = connected_components(
        tiled.mapInArrow(build_spanning_forests, "a long, b long")
    )
    return components.select(
        col("node").alias("fingerprint"), col("component").alias("group")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _tiled(fingerprints: DataFrame, hasher: GolayHasher, bucket_rows: int) -> DataFrame:
    """Return ``tile, fingerprint`` rows such that any two fingerprints with a common key share a tile."""

    def compute_keys(values: pa.Array) -> pa.Array:
        return hasher.keys(values.to_numpy())

    keyed = fingerprints.select(
        "fingerprint",
        explode(arrow_udf(compute_keys, "array<long>")("fingerprint")).alias("key"),
    )
    hot_keys = (
        keyed.groupBy("key")
        .agg(ceil(count("*") / bucket_rows).alias("parts"))
        .where(col("parts") > 1)
    )
    num_parts = coalesce("parts", lit(1))
    part = pmod(xxhash64("fingerprint"), num_parts)
    return (
        keyed.join(broadcast_if_small(hot_keys), "key", "left")
        .withColumn("other", explode(sequence(lit(0), num_parts - 1)))
        .select(
            xxhash64("key", least(part, "other"), greatest(part, "other")).alias(
                "tile"
            ),
            "fingerprint",
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows already sorted by tile so that no tile spans multiple batches."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["tile"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_tiles, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_tiles
    yield buffer


def _find_spanning_edges(
    tiles: np.ndarray, values: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Check Hamming distances within each tile and link each fingerprint to the smallest one in its component."""
    distinct, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(distinct))
    left = np.arange(len(values))
    for offset in range(1, len(values)):
        left = left[: np.searchsorted(left, len(values) - offset)]
        left = left[tiles[left] == tiles[left + offset]]
        if not len(left):
            break
        matches = left[
            np.bitwise_count((values[left] ^ values[left + offset]).view(np.uint64))
            <= max_distance
        ]
        roots = _union_pairs(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return [distinct[non_roots], distinct[roots[non_roots]]]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs with vectorised union-find: attach higher roots to lower ones, then compress all paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        root_pairs = roots[left[is_disjoint]], roots[right[is_disjoint]]
        roots[np.maximum(*root_pairs)] = np.minimum(*root_pairs)
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
