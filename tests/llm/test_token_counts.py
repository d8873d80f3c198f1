"""Token counts match the underlying tokenizer libraries, and cached texts are not tokenized again."""

from __future__ import annotations

from collections.abc import Callable

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col

from cellarbook.llm import queries
from cellarbook.llm.token_counts import CACHE_TABLE, Tokenizer, count_tokens
from cellarbook.llm.tokenizer_files import resolve_tokenizer_path
from cellarbook.sources.store import Store
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents

PIECES = "piece_bpe_32k.model"
BYTE_PAIRS = "byte_bpe_50k.json"


def make_reference_token_counter(name: str) -> Callable[[str], int]:
    if name == PIECES:
        processor = sentencepiece.SentencePieceProcessor(
            model_file=str(resolve_tokenizer_path(name))
        )
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("name", [PIECES, BYTE_PAIRS])
def test_edge_case_rows(spark, name):
    reference_counter = make_reference_token_counter(name)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows(count_tokens(make_edge_case_documents(spark), tokenizer), expected)
    assert not count_tokens(make_edge_case_documents(spark, []), tokenizer).collect()


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PIECES))
    cache_dir = str(tmp_path)
    count_tokens(documents(spark, ["one", "one", None, ""]), tokenizer, cache_dir)
    store = Store(spark, cache_dir)
    assert store.read(CACHE_TABLE).count() == 2

    # Inflate the cached counts to distinguish cache hits from recomputed values.
    inflated_df = store.read(CACHE_TABLE).withColumn("n_tokens", col("n_tokens") + 100)
    with store.transaction() as transaction:
        transaction.replace_partitions(
            CACHE_TABLE, inflated_df, col("tokenizer_digest"), [tokenizer.digest]
        )
    next_batch_df = documents(spark, ["one", "one two", "one two"])
    for _ in range(2):
        assert_same_rows(
            count_tokens(next_batch_df, tokenizer, cache_dir),
            [(0, 3, 101), (1, 7, 2), (2, 7, 2)],
        )
        assert Store(spark, cache_dir).read(CACHE_TABLE).count() == 3
    assert len(Store(spark, cache_dir).folders(CACHE_TABLE)) == 2

    other_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIRS))
    assert_same_rows(
        count_tokens(next_batch_df, other_tokenizer, cache_dir),
        [(0, 3, 1), (1, 7, 2), (2, 7, 2)],
    )


def test_token_counts_match_reference_on_sample(spark, sample, sample_texts):
    reference_counter = make_reference_token_counter(PIECES)
    expected = [
        (
            doc_id,
            len(text.encode()),
            reference_counter(text),
            reference_counter(text) > 4096,
        )
        for doc_id, text in sample_texts.items()
    ]
    assert_same_rows(queries.token_counts(spark, sample), expected)
