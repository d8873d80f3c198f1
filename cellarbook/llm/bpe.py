"""Byte-level BPE encoding and decoding, in time linear in the text length.

Two tokens are *compatible* if applying BPE merges to their concatenated bytes yields the same two tokens. A token
sequence is the BPE encoding of its bytes if and only if all adjacent tokens are compatible, so that sequence is
unique. The encoder searches for it left to right. It tries the longest token first, which an Aho-Corasick automaton
supplies for every position, and backtracks to shorter ones. Dead-end positions are never revisited
(van Antwerpen and Neubeck, "So many tokens, so little time", 2024).

The automaton operates on strings, so bytes are represented as the Latin-1 characters with the same code points.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from cellarbook.llm.batches import (
    MAX_CACHE_BYTES,
    BoundedCache,
    with_text_derived_columns,
    split_into_blocks,
    compute_offsets,
)
from cellarbook.operators.columns import with_column_once

# Pre-tokenization pattern for the 50k rank files. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_TOKEN = -1


class Vocabulary:
    """A BPE vocabulary indexed for encoding. A token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.pattern = pattern
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.spellings: list[str | None] = [None] * (max(ranks.values()) + 1)
        self.automaton = ahocorasick.Automaton()
        for token_text, token_id in self.ranks.items():
            self.spellings[token_id] = token_text
            # A token that is unreachable through merges can only match an entire pre-tokenized piece.
            if self._merged(token_text) == [token_text]:
                self.automaton.add_word(token_text, (token_id, len(token_text) - 1))
        self.automaton.make_automaton()
        self.lengths = [len(token_text or "") for token_text in self.spellings]
        self.shorter = [
            self._longest_proper_prefix(token_text or "")
            for token_text in self.spellings
        ]

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines()]
        return cls(
            {
                base64.b64decode(line[0]): int(line[1])
                for line in lines
                if len(line) == 2
            },
            pattern,
        )

    def compatible(self, pair: tuple[int, int]) -> bool:
        """Return whether two tokens can be adjacent in a BPE encoding. Cost is bounded by the maximum token length."""
        left = self.spellings[pair[0]]
        right = self.spellings[pair[1]]
        return self._merged(left + right) == [left, right]

    def _merged(self, text: str) -> list[str]:
        parts, get_rank = list(text), self.ranks.get
        ranks = [get_rank(left + right, math.inf) for left, right in pairwise(parts)]
        while ranks and (min_rank := min(ranks)) < math.inf:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(parts[index - 1] + parts[index], math.inf)
            if index < len(ranks):
                ranks[index] = get_rank(parts[index] + parts[index + 1], math.inf)
        return parts

    def _longest_proper_prefix(self, token_text: str) -> int:
        prefixes = (token_text[:length] for length in range(len(token_text) - 1, 0, -1))
        return next(
            (self.ranks[prefix] for prefix in prefixes if prefix in self.automaton),
            _NO_TOKEN,
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, the encoding of each full text without special tokens.

    Null or empty text yields no tokens. Invalid UTF-8 bytes are encoded as U+FFFD. Rows are encoded independently,
    so duplicates are preserved. Other columns pass through, including nulls; an existing ``token_ids`` is replaced.
    """
    return with_text_derived_columns(
        documents,
        {"token_ids": pa.list_(pa.int32())},
        lambda: Encoder(vocabulary).encode_block,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the bytes decoded from ``token_ids``. Cast it to string to get the text.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    tokens = pa.array(
        [
            text if text is None else text.encode("latin-1")
            for text in vocabulary.spellings
        ],
        pa.binary(),
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in split_into_blocks(batch.value_lengths()):
                id_lists = batch[block]
                ids = id_lists.flatten()
                in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
                offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
                token_bytes = tokens.take(pc.if_else(in_range, ids, None))
                yield pc.binary_join(
                    pa.ListArray.from_arrays(
                        offsets, token_bytes, mask=id_lists.is_null()
                    ),
                    b"",
                )

    input_df = with_column_once(encoded_df, "token_ids", col("token_ids"))
    return input_df.withColumn(
        "decoded", arrow_udf(decode_batches, "binary")("token_ids")
    )


class Encoder:
    """A per-task BPE encoder that caches encoded pieces and token-pair compatibility checks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._pattern = regex.compile(vocabulary.pattern)
        self._compatible = BoundedCache(vocabulary.compatible, MAX_CACHE_BYTES // 2)
        self._packed_ids = BoundedCache(
            lambda piece: array("i", self.encode_piece(piece.encode())).tobytes()
        )

    def encode_block(self, texts: list[bytes]) -> list[pa.Array]:
        """Return a single column containing the token ids of each text."""
        packed = [
            b"".join(map(self._packed_ids.__getitem__, self._pieces(text)))
            for text in texts
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return [pa.ListArray.from_arrays(compute_offsets(packed) // ids.itemsize, ids)]

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token ids for one match of the split pattern."""
        vocabulary = self._vocabulary
        text = piece.decode("latin-1")
        if text in vocabulary.ranks:
            return [vocabulary.ranks[text]]
        size = len(piece)
        lengths = vocabulary.lengths
        prefix_ids = vocabulary.shorter
        compatible = self._compatible

        # Matches are ordered by end position, so the longest match at each start position is written last.
        longest_match = [_NO_TOKEN] * (size + 1)
        for last_index, (token_id, last_offset) in vocabulary.automaton.iter(text):
            longest_match[last_index - last_offset] = token_id

        token_ids, dead_end = [], bytearray(size + 1)
        position, token_id = 0, longest_match[0]
        while position < size:
            end = position + lengths[token_id]
            if not dead_end[end] and (
                not token_ids or compatible[token_ids[-1], token_id]
            ):
                token_ids.append(token_id)
                position, token_id = end, longest_match[end]
            elif prefix_ids[token_id] != _NO_TOKEN:
                token_id = prefix_ids[token_id]
            else:
                dead_end[position] = True
                token_id = token_ids.pop()
                position -= lengths[token_id]
        return token_ids

    def _pieces(self, text: bytes) -> list[str]:
        decoded = text.decode(errors="replace")
        if self._pattern.groups:
            return [match[0] for match in self._pattern.finditer(decoded)]
        return self._pattern.findall(decoded)
