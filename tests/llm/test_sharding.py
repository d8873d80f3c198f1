"""Shards cover every row, are balanced in size and have contiguous slot numbers."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from cellarbook.llm import queries
from cellarbook.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    make_edge_case_documents,
)


def compute_shard_sizes(rows: list[Row], shards: int) -> list[int]:
    """Return each shard's size in bytes, asserting that every row is assigned and slots are contiguous."""
    rows_by_shard = [
        [row for row in rows if row["shard"] == shard] for shard in range(shards)
    ]
    assert sum(map(len, rows_by_shard)) == len(rows)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard
    )
    return [sum(row["size"] for row in shard_rows) for shard_rows in rows_by_shard]


def test_splits_hot_key_and_colocates_small_groups(spark):
    texts = [
        *["hot" * 30] * 2000,
        *(f"{index} " * (1 + index % 40) for index in range(2000) for _ in range(2)),
    ]
    rows = assign_shards(documents(spark, texts), 8).collect()
    sizes = compute_shard_sizes(rows, 8)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.02)

    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row["text"]].add(row["shard"])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]
    assert_same_rows(assign_shards(documents(spark, texts).repartition(3), 8), rows)


def test_edge_case_rows(spark):
    result_df = assign_shards(make_edge_case_documents(spark), 3)
    assert sum(compute_shard_sizes(result_df.collect(), 3)) == sum(
        len((row[1] or "").encode()) + 1 for row in EDGE_CASE_ROWS
    )
    assert_same_rows(result_df.select("doc_id", "text", "lang"), EDGE_CASE_ROWS)
    assert_columns_preserved(result_df, "size", "shard", "slot")
    assert not assign_shards(make_edge_case_documents(spark, []), 3).collect()
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(make_edge_case_documents(spark), 0)


def test_writes_all_texts_in_slot_order(spark, tmp_path):
    texts = [f"text {index}" for index in range(200)]
    write_shards(documents(spark, texts), 2, str(tmp_path / "shards"))
    shards = [
        pq.read_table(shard_dir).to_pydict()
        for shard_dir in sorted(tmp_path.glob("shards/shard=*"))
    ]
    assert len(shards) == 2 and all(
        shard["slot"] == list(range(len(shard["slot"]))) for shard in shards
    )
    assert sorted(shards[0]["text"] + shards[1]["text"]) == sorted(texts)


def test_shard_assignments_on_sample(spark, sample, sample_texts):
    rows = queries.shard_assignments(spark, sample).collect()
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    sizes = compute_shard_sizes(rows, 8)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.06)
