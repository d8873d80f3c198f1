"""SimHash fingerprints match a reference, Golay keys have no false negatives, and near-duplicate groups are exact."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from cellarbook.llm import queries
from cellarbook.llm.golay import GolayHasher
from cellarbook.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_edge_case_documents,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(
    fingerprints: set[int], max_distance: int = 4
) -> set[frozenset[int]]:
    components = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def test_golay_code_is_perfect():
    indices = GolayHasher().indices(np.arange(2**11))
    assert (
        sorted(np.count_nonzero(indices >= 0, axis=1))
        == [1] * (1 + 23 + 253) + [6] * 1771
    )


@pytest.mark.parametrize(("long_keys", "stride"), [(False, 1), (True, 11)])
def test_fingerprints_within_hamming_distance_four_share_a_key(long_keys, stride):
    def compute_row_tagged_keys(fingerprints: np.ndarray) -> np.ndarray:
        keys = hasher.keys(fingerprints.view(np.int64))
        return keys.value_parent_indices().to_numpy() << 51 | keys.flatten().to_numpy()

    hasher = GolayHasher(long_keys)
    rng = np.random.default_rng(0)
    error_masks = [
        sum(bits)
        for count in range(5)
        for bits in combinations([1 << bit for bit in range(64)], count)
    ]
    for mask_batch in np.array_split(np.array(error_masks[::stride], np.uint64), 200):
        fingerprints = rng.integers(2**64, size=len(mask_batch), dtype=np.uint64)
        shared_keys = np.intersect1d(
            compute_row_tagged_keys(fingerprints),
            compute_row_tagged_keys(fingerprints ^ mask_batch),
            assume_unique=True,
        )
        assert len(np.unique(shared_keys >> 51)) == len(mask_batch)


@pytest.mark.parametrize(
    ("distance", "bucket_rows", "long_keys"), [(4, 16, False), (3, 4096, True)]
)
def test_components_match_reference_for_chains_and_dense_cluster(
    spark, distance, bucket_rows, long_keys
):
    rng = random.Random(4)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(63), num_bits))

    fingerprints = [rng.getrandbits(64) - 2**63 for _ in range(100)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randrange(7)) for _ in range(300)
    ]
    for _ in range(100):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([2, 4, 4, 5]))
        )
    df = table(spark, "fingerprint long", [(value,) for value in set(fingerprints)])
    labels = dict(
        find_fingerprint_components(df, distance, bucket_rows, long_keys).collect()
    )
    actual = {
        frozenset(value for value in labels if labels[value] == label)
        for label in labels.values()
    }
    assert actual == {
        component
        for component in find_connected_components(set(fingerprints), distance)
        if len(component) > 1
    }


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (11, LONG_TEXT.upper() + " more", None),
        EDGE_CASE_ROWS[3],
        (None, EDGE_CASE_ROWS[3][1], None),
    ]
    actual = find_near_duplicate_groups(make_edge_case_documents(spark, rows)).collect()
    component_ids = [1, 1, 1, 4, -6, -6, -6, None, None, 2**62, 10, 10, 4, 4]
    expected = [
        (row[0], fingerprint(row[1]), component_id)
        for row, component_id in zip(rows, component_ids, strict=True)
    ]
    assert_same_rows(
        [
            (row["doc_id"], row["fingerprint"] % 2**64, row["component_id"])
            for row in actual
        ],
        expected,
    )

    deduplicated_df = drop_near_duplicates(make_edge_case_documents(spark, rows))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang"),
        [EDGE_CASE_ROWS[index] for index in (0, 3, 6, 7, 8, 9, 10)],
    )
    assert_columns_preserved(deduplicated_df)


def test_accepts_empty_input_and_rejects_unsupported_distance(spark):
    assert not drop_near_duplicates(make_edge_case_documents(spark, [])).collect()
    with pytest.raises(ValueError, match="0 to 4 bits"):
        find_fingerprint_components(table(spark, "fingerprint long", []), 5)


def test_near_duplicates_match_reference_on_sample(spark, sample, sample_texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    expected = []
    for component in find_connected_components(set(fingerprints.values())):
        doc_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(doc_ids)) for doc_id in doc_ids
        ]
    assert_same_rows(queries.near_duplicates(spark, sample), expected)
