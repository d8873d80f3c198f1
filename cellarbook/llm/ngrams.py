"""Extract n-grams from text as arrays of word hashes and compute their 64-bit keys."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from cellarbook.llm.batches import split_into_blocks, compute_offsets

TEXT_BYTES_PER_BLOCK = 6 * 2**20

# Start and end tokens. Both contain a space, so they cannot equal a real word.
_START = xxhash.xxh3_64_digest(b"< start")
_END = xxhash.xxh3_64_digest(b"end >")
# An odd constant close to 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ngrams:
    """N-grams for a block of texts. ``words`` has one row per word or end token, preceded by its context.

    ``lengths`` is the number of n-grams per text, and ``rows`` holds the corresponding input rows.
    """

    words: np.ndarray
    lengths: np.ndarray
    rows: pa.RecordBatch


def iter_ngram_blocks(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[Ngrams]:
    """Tokenize the binary ``text`` column on ASCII whitespace and yield blocks of n-grams.

    Case and punctuation are preserved because they help distinguish junk from prose.
    """
    padding = _START * (order - 1)
    for batch in batches:
        for block in split_into_blocks(
            pc.binary_length(batch["text"]), TEXT_BYTES_PER_BLOCK
        ):
            texts = batch["text"][block].to_pylist()
            hashed = [
                b"".join([padding, *map(xxhash.xxh3_64_digest, text.split()), _END])
                for text in texts
            ]
            windows = sliding_window_view(
                np.frombuffer(b"".join(hashed), np.uint64), order
            )
            is_valid = windows[:, -1] != start_context(1).item()
            lengths = (
                np.diff(compute_offsets(hashed)) - len(padding)
            ) // windows.itemsize
            yield Ngrams(windows.compress(is_valid, axis=0), lengths, batch[block])


def start_context(length: int) -> np.ndarray:
    """Return a single row of ``length`` start tokens, the context that precedes a text."""
    return np.frombuffer(_START * length, np.uint64)[None, :]


def hash_ngrams(words: np.ndarray) -> np.ndarray:
    """Hash each row of ``words`` to a 64-bit key. An empty n-gram hashes to 0."""
    keys = np.zeros(len(words), np.uint64)
    for column in words.T:
        keys ^= keys >> 29
        keys *= _HASH_MULTIPLIER
        keys += column
    return keys


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to keys that distribute evenly across shards, even for consecutive ``values``."""
    return values.astype(np.uint64) * _HASH_MULTIPLIER
