"""Test that the backtracking encoder matches standard BPE and that decoding restores the input."""

from __future__ import annotations

import hashlib
import struct
import sys
import unicodedata

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarbook.errors import InputError
from cellarbook.llm import bpe, queries
from cellarbook.llm.batches import BoundedCache
from cellarbook.llm.tokenizer_files import resolve_tokenizer_path
from tests.builders import table
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_edge_case_documents,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def encode_texts(vocabulary: bpe.Vocabulary, *texts: str) -> list[list[int]]:
    return (
        bpe.Encoder(vocabulary)
        .encode_block([text.encode() for text in texts])[0]
        .to_pylist()
    )


@settings(deadline=None)
@given(st.text() | st.text(" \n\t'slea0é!"))
def test_encoding_matches_tiktoken(vocabulary, tiktoken_encoding, text):
    assert encode_texts(vocabulary, text) == [tiktoken_encoding.encode_ordinary(text)]


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    st.text("abc", max_size=60),
)
def test_handles_arbitrary_rank_order_and_unreachable_tokens(tokens, text):
    ranks = BYTE_VOCABULARY | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    reference = tiktoken.Encoding(
        "test", pat_str=r"(\w)+", mergeable_ranks=ranks, special_tokens={}
    )
    texts = [text, *tokens, "".join(tokens)]
    assert encode_texts(bpe.Vocabulary(ranks, r"(\w)+"), *texts) == list(
        map(reference.encode_ordinary, texts)
    )


def test_all_assigned_unicode_characters_match_tiktoken(vocabulary, tiktoken_encoding):
    characters = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(f"{character}'s " for character in characters)
    assert encode_texts(vocabulary, text) == [tiktoken_encoding.encode_ordinary(text)]


@pytest.mark.parametrize("unit", ["a", "ab", " ", "é", "thetion"])
def test_backtracking_is_linear_on_long_pretoken(
    vocabulary, tiktoken_encoding, monkeypatch, unit
):
    lookups = []
    monkeypatch.setattr(
        BoundedCache,
        "__getitem__",
        lambda cache, key: lookups.append(0) or dict.__getitem__(cache, key),
    )
    text = unit * 5_000
    assert encode_texts(vocabulary, text) == [tiktoken_encoding.encode_ordinary(text)]
    assert len(lookups) < 10 * len(text.encode())


def test_edge_case_rows_round_trip(spark, vocabulary, tiktoken_encoding):
    result = bpe.decode(
        bpe.encode(make_edge_case_documents(spark), vocabulary), vocabulary
    )
    expected = [
        (
            row[0],
            tiktoken_encoding.encode_ordinary(row[1] or ""),
            (row[1] or "").encode(),
        )
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(result.select("doc_id", "token_ids", "decoded"), expected)
    assert_columns_preserved(result, "token_ids", "decoded")
    assert not bpe.decode(
        bpe.encode(make_edge_case_documents(spark, []), vocabulary), vocabulary
    ).collect()


def test_invalid_token_ids_decode_to_null(spark):
    rows = [([97, 98],), ([],), (None,), ([97, None],), ([256],), ([-1],)]
    result = bpe.decode(
        table(spark, "token_ids array<int>", rows), bpe.Vocabulary(BYTE_VOCABULARY)
    )
    assert [row["decoded"] for row in result.collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_rejects_incomplete_or_missing_vocabulary(tmp_path):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
    with pytest.raises(InputError, match="no tokenizer file"):
        resolve_tokenizer_path("missing.tiktoken", str(tmp_path))


def test_sample_corpus_round_trip(spark, sample, sample_texts, tiktoken_encoding):
    def compute_digests(text: str) -> tuple[int, str, str]:
        token_ids = tiktoken_encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text)) for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, sample), expected)
