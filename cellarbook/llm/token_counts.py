"""Token counting with a content-addressed cache, so that no text is tokenized twice.

The cache is a store table keyed by text digest and tokenizer digest, with one partition per tokenizer version. Each
run joins its digests to that partition, tokenizes the deduplicated cache misses, and appends the new counts in a
single commit. An interrupted run leaves the cache unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, octet_length, sha2, unhex

from cellarbook.llm.batches import BlockFunction, with_text_derived_columns, text_bytes
from cellarbook.operators.joins import prune_history, splittable_join
from cellarbook.session import materialize, materialize_with_metrics
from cellarbook.sources.store import Store

CACHE_TABLE = "token_counts"

_CACHE_KEY = ["tokenizer_digest", "content_digest"]
_LIBRARY_VERSIONS = {
    ".json": f"tokenizers {tokenizers.__version__}",
    ".model": f"sentencepiece {sentencepiece.__version__}",
}


@dataclass(frozen=True)
class Tokenizer:
    """The content of a tokenizer file: ``.json`` for the tokenizers library, ``.model`` for SentencePiece."""

    suffix: str
    content: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        path = Path(path)
        if path.suffix not in _LIBRARY_VERSIONS:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        return cls(path.suffix, path.read_bytes())

    @property
    def digest(self) -> str:
        """A hash of the file content and the version of the library that reads it."""
        return hashlib.sha256(
            _LIBRARY_VERSIONS[self.suffix].encode() + b"\0" + self.content
        ).hexdigest()[:32]

    def load(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens, without added special tokens, truncation or padding."""
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text, num_threads=1))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, cache_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, reading and updating the cache at ``cache_path``.

    Without a path, a temporary cache is used until the application ends. Text is normalised only in ways that keep
    its count defined and unchanged: null becomes an empty string, and invalid UTF-8 bytes become U+FFFD. Texts are
    never truncated. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    store = Store(documents.sparkSession, cache_path)
    keyed = documents.select(
        "doc_id", make_valid_utf8(text_bytes().cast("string")).alias("text")
    ).withColumns(
        {
            "tokenizer_digest": lit(tokenizer.digest),
            "content_digest": unhex(sha2("text", 256)),
        }
    )
    digests = materialize(
        keyed.select(
            "doc_id", octet_length("text").cast("long").alias("n_bytes"), *_CACHE_KEY
        )
    )

    def read_cache() -> DataFrame:
        schema_template = digests.select(*_CACHE_KEY, col("n_bytes").alias("n_tokens"))
        return store.read(
            CACHE_TABLE, like=schema_template, partitions=[tokenizer.digest]
        )

    misses, metrics = materialize_with_metrics(
        digests.select(_CACHE_KEY).distinct().join(read_cache(), _CACHE_KEY, "anti")
    )
    if metrics["count"]:
        if tokenizer.digest in store.partitions(CACHE_TABLE):
            keyed = prune_history(keyed, misses, metrics["count"], ["content_digest"])
        distinct_texts = keyed.select("content_digest", "text").dropDuplicates(
            ["content_digest"]
        )
        new_counts = _with_token_count(
            distinct_texts.join(misses, "content_digest"), tokenizer
        )
        with store.transaction() as transaction:
            transaction.append(
                CACHE_TABLE,
                new_counts.select(*_CACHE_KEY, "n_tokens"),
                col("tokenizer_digest"),
            )
    return splittable_join(digests, read_cache(), _CACHE_KEY, "left").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _with_token_count(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def make_token_counter() -> BlockFunction:
        count = tokenizer.load()
        return lambda block: [[count(text.decode()) for text in block]]

    return with_text_derived_columns(
        texts, {"n_tokens": pa.int64()}, make_token_counter
    )
