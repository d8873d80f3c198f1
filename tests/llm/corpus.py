"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ri su".split(),
    "bb": "sch ung ein ber ach lich keit ver ö ß".split(),
    "cc": "да не по ст ов ен ра ко ли ж".split(),
}
# Names that collide with the operators' output or intermediate columns, and names that need quoting.
CONFLICTING_COLUMNS = (
    *"score token_ids decoded secrets fingerprint size shard slot words position row features prediction".split(),
    *"count group key text_hash n_tokens document label fold draw range masked LANG_PRED".split(),
    "a.b",
    "with space",
)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate text from synthetic words, a few of them frequent and many rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.choice([1, 1, 2, 3])))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text(0, 300_000)
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", "aa"),
    (3, " \t\r\n\v\f ", "aa"),
    (4, "12 + 34 = 46 !!!", "bb"),
    (5, generate_text(5, 60), "aa"),
    (5, generate_text(5, 60), "aa"),
    (-6, generate_text(5, 60), None),
    (None, generate_text(7, 60, "bb"), "bb"),
    (None, generate_text(8, 60, "cc"), "cc"),
    (2**62, "İSTANBUL ΟΔΟΣ é \0 🙂 漢字\xa0x\x1fy <|endoftext|> <s> it's", "aa"),
    (10, LONG_TEXT, "aa"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return table(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, "aa") for doc_id, text in enumerate(texts)],
    )


def make_edge_case_documents(
    spark: SparkSession, rows: Sequence[tuple] = EDGE_CASE_ROWS
) -> DataFrame:
    """Build documents with conflicting extra columns. Default rows cover nulls, duplicates, empty and long texts."""
    return table(spark, DOCUMENT_SCHEMA, rows).select(
        "*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_columns_preserved(result: DataFrame, *replaced: str) -> None:
    """Assert that the extra columns from :func:`make_edge_case_documents` are unchanged, except for ``replaced``."""
    first_row = result.first()
    assert all(
        first_row[name] == "own"
        for name in CONFLICTING_COLUMNS
        if name.lower() not in replaced
    )
    assert len({name.lower() for name in result.columns}) == len(result.columns)
