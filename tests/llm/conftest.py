"""Fixtures for the corpus operators."""

from __future__ import annotations

import base64

import pytest
import tiktoken

from cellarbook.llm import bpe
from cellarbook.llm.queries import RANK_FILE
from cellarbook.llm.tokenizer_files import resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> bpe.Vocabulary:
    return bpe.Vocabulary.from_file(resolve_tokenizer_path(RANK_FILE))


@pytest.fixture(scope="session")
def tiktoken_encoding() -> tiktoken.Encoding:
    """Build a tiktoken encoding from the same ranks, as an independent reference implementation."""
    lines = map(
        bytes.split, resolve_tokenizer_path(RANK_FILE).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def sample(archives) -> str:
    """Return the path to a sample corpus of 1,000 documents."""
    return str(archives / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(spark, sample) -> dict[int, str]:
    return dict(
        spark.read.parquet(f"{sample}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
