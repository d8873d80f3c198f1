"""Blocking keys for 64-bit fingerprints: any two within Hamming distance 4 share at least one key.

The binary Golay code is perfect: each 23-bit word lies within three bits of exactly one of its 4,096 codewords.
Decoding a word and its neighbours therefore gives one or six 12-bit indices, and words that differ in up to two
bits always share one of them (Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a
fault-tolerant indexing", 2000). If they differ in just one bit, each has the other's primary (nearest-codeword)
index among its six. They therefore share the lower of the two, so only the *low* indices, those no greater than
the primary index, are needed.

Twelve bits would give far too few buckets, so each key combines two of a fingerprint's three segments. By the
pigeonhole principle, four bit errors are distributed in one of two ways:

- two segments have at most one error each, so both match on a low index;
- one segment has none and the others two each, so it matches exactly and the next segment matches on an index.

This yields about 45 keys of at least 24 bits per fingerprint. Billions of fingerprints would overload those buckets,
so *long* keys of at least 33 bits are also supported. There are four times as many, based on a different case split:

- every segment has an error, so none has more than two: two match on a low index and the third on any index;
- one segment has none, so it matches exactly, and whichever other has at most two errors matches on an index.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_KEY_BITS = 3 * _INDEX_BITS
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_MAX_INDICES = 6


class GolayHasher:
    """Generates blocking keys using a lookup table from each syndrome to its error patterns of up to four bits."""

    def __init__(self, long_keys: bool = False):
        self._long_keys = long_keys
        patterns = [
            bits
            for weight in range(5)
            for bits in combinations(range(_WORD_BITS), weight)
        ]
        errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
        self._errors = np.full((2**_CHECK_BITS, _MAX_INDICES), -1)
        next_slot = [0] * 2**_CHECK_BITS
        for error, syndrome in zip(
            errors.tolist(), _compute_syndromes(errors).tolist()
        ):
            self._errors[syndrome, next_slot[syndrome]] = error
            next_slot[syndrome] += 1

    def indices(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of the codewords within four bits of each word, nearest first and padded with -1."""
        errors = self._errors[_compute_syndromes(words)]
        return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)

    def keys(self, fingerprints: np.ndarray) -> pa.Array:
        """Return the list of blocking keys for each fingerprint."""
        segments = [
            (fingerprints >> offset) & (2**width - 1) for offset, width in _SEGMENTS
        ]
        all_indices = [self.indices(segment) for segment in segments]
        low_indices = [
            np.where(indices <= indices[:, :1], indices, -1) for indices in all_indices
        ]
        tables = []
        for first, second, third in ((0, 1, 2), (1, 2, 0), (2, 0, 1)):
            exact = segments[first][:, None]
            if self._long_keys:
                tables += [
                    (low_indices[first], low_indices[second], all_indices[third]),
                    (exact, all_indices[second]),
                    (exact, all_indices[third]),
                ]
            else:
                tables += [
                    (low_indices[first], low_indices[second]),
                    (exact, all_indices[second]),
                ]
        keys = np.hstack(
            [
                table_id << _KEY_BITS | reduce(_concat_indices, parts)
                for table_id, parts in enumerate(tables)
            ]
        )
        is_valid = keys >= 0
        return pa.ListArray.from_arrays(
            np.concatenate([[0], is_valid.sum(axis=1).cumsum()]), keys[is_valid]
        )


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word, treated as a polynomial, modulo the generator polynomial."""
    for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
        words = words ^ ((words >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _concat_indices(left: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Bit-concatenate each ``left`` value with each index in its row. The result is negative if either is missing."""
    combined = left[:, :, None] << _INDEX_BITS | indices[:, None, :]
    return combined.reshape(len(left), left.shape[1] * indices.shape[1])
